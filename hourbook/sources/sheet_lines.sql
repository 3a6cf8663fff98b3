-- The working sheet with what the reports need to know about each line.
SELECT
    *,
    translate(entry_label, $ASCII_CASE) AS label,
    CAST(duration_hours AS DECIMAL(24, 4)) AS hours,
    TRY_CAST(regexp_extract(entry_date, '^\d{4}-\d\d-\d\d') AS DATE) AS work_day,
    NOT contains(translate(ps_number, $ASCII_CASE), 'administrative profile') AS is_student,
    regexp_matches(label, 'no show|ns ?[123]') AS is_no_show,
    is_no_show OR label = 'missed meeting' AS is_absence,
    regexp_matches(label, '1:1|1 to 1|1-1|1 on 1|session') AND NOT is_no_show AS is_session
FROM $sheet_rows
