WITH meeting AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ps_number ORDER BY work_day, line_id) AS place,
        row_number() OVER (PARTITION BY ps_number, is_absence ORDER BY work_day, line_id)
            AS own_place
    FROM $sheet_lines
    WHERE is_student AND work_day IS NOT NULL AND (is_absence OR is_session)
)
SELECT
    ps_number,
    arg_min(line_id, place) AS first_line_id,
    min(work_day) AS first_day,
    max(work_day) AS last_day,
    count(*) AS absence_count
FROM meeting
WHERE is_absence
GROUP BY ps_number, place - own_place
HAVING absence_count >= 2
