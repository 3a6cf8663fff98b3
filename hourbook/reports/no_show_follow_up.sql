WITH line AS (SELECT * FROM $sheet_lines WHERE is_student AND work_day IS NOT NULL)
SELECT
    absence.line_id,
    absence.ps_number,
    absence.work_day AS absence_day,
    held.line_id AS next_line_id,
    CAST(held.work_day - absence.work_day AS INTEGER) AS days_waited
FROM (FROM line WHERE is_absence) AS absence
LEFT JOIN (FROM line WHERE is_session) AS held
    ON held.ps_number = absence.ps_number AND held.work_day > absence.work_day
QUALIFY row_number() OVER (PARTITION BY absence.line_id ORDER BY held.work_day, held.line_id) = 1
