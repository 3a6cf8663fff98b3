WITH based AS (
    SELECT
        line_id,
        label,
        CASE
            WHEN is_absence THEN 'No Show'
            WHEN label IS NULL OR ps_number IS NULL OR logged_by IN $exempt_names THEN category
            WHEN contains(translate(ps_number, $ASCII_CASE), 'administrative') THEN category
            ELSE 'Student Task'
        END AS base
    FROM $sheet_lines
)
SELECT
    line_id,
    CASE
        WHEN base IS NULL OR base IN ('No Show', 'Administrative Task') THEN base
        WHEN label = 'student task' OR contains(label, 'student comm') THEN 'Student Task'
        WHEN (label = 'mpr' OR contains(label, 'report')) AND NOT contains(label, 'student task')
            THEN 'Administrative Task'
        WHEN regexp_matches(label, '1:1|1 to 1|1-1|1 on 1|session') THEN 'Student Session'
        WHEN contains(label, 'whatsapp') AND base <> 'Student Session' THEN 'Whatsapp Communication'
        ELSE base
    END AS category
FROM based
