WITH worked AS (
    SELECT logged_by, work_day, sum(coalesce(duration_minutes, 0))::BIGINT AS day_minutes
    FROM $part_time_lines
    WHERE work_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    worked.logged_by,
    worked.work_day,
    worked.day_minutes,
    sum(recent.day_minutes)::BIGINT AS week_minutes,
    count(*)::INTEGER AS days_worked
FROM worked
JOIN worked AS recent
    ON recent.logged_by = worked.logged_by AND worked.work_day - recent.work_day BETWEEN 0 AND 6
GROUP BY ALL
