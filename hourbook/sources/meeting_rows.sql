-- The meeting reports with missing markers as null, and the day of each meeting.
SELECT
    if(COLUMNS(* EXCLUDE received_at) IN $missing_markers, NULL, COLUMNS(* EXCLUDE received_at)),
    received_at,
    TRY_CAST(regexp_extract(meeting_date, '^\d{4}-\d\d-\d\d') AS DATE) AS meeting_day
FROM meeting_reports
