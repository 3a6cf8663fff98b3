WITH balance AS (
    SELECT
        mentor,
        coalesce(worked, 0) AS total_hours,
        coalesce(2.5 * student_count, 0) AS allowed,
        coalesce(CAST(requested_hours AS DECIMAL(24, 4)), 0) AS requested,
        greatest(total_hours - allowed, 0) AS overrun,
        greatest(least(overrun, requested), 0) AS covered
    FROM $worked_hours AS logged
    FULL JOIN $requested_extra_hours AS request USING (mentor)
    LEFT JOIN $mentor_allowances AS allowance USING (mentor)
)
SELECT
    mentor,
    CAST(total_hours AS DOUBLE) AS total_hours,
    CAST(allowed AS DOUBLE) AS allowed_hours,
    CAST(requested AS DOUBLE) AS requested_hours,
    CAST(overrun AS DOUBLE) AS overrun_hours,
    CAST(covered AS DOUBLE) AS covered_hours,
    CAST(overrun - covered AS DOUBLE) AS uncovered_hours,
    CAST(greatest(requested - covered, 0) AS DOUBLE) AS unused_hours
FROM balance
