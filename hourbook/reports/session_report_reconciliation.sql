WITH logged AS (
    SELECT
        ps_number AS student_id,
        work_day AS meeting_day,
        count(*) AS sessions,
        sum(duration_minutes) AS minutes
    FROM $sheet_lines
    WHERE is_session AND is_student AND work_day IS NOT NULL
    GROUP BY ALL
),
reported AS (
    SELECT student_id, meeting_day, count(*) AS reports
    FROM $meeting_rows
    WHERE student_id IS NOT NULL AND meeting_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    student_id,
    meeting_day,
    coalesce(sessions, 0) AS session_count,
    coalesce(reports, 0) AS report_count,
    coalesce(minutes, 0)::BIGINT AS session_minutes,
    CASE WHEN reports IS NULL THEN 'unreported'
        WHEN sessions IS NULL THEN 'unlogged' ELSE 'both' END
        AS status
FROM logged
FULL JOIN reported USING (student_id, meeting_day)
