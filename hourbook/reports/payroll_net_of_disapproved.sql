WITH paid AS (
    SELECT
        logged_by AS mentor,
        coalesce(sum(duration_hours::DECIMAL(24, 4)), 0) AS logged,
        coalesce(sum(duration_hours::DECIMAL(24, 4)) FILTER (audit_remark IN (
            'No show > 20 min - Disapproved for payment',
            'Dummy entry - Disapproved for payment',
            'Task pertaining to previous or next month will not be paid'
        )), 0) AS refused
    FROM $audit_timesheets
    WHERE logged_by IS NOT NULL AND billable IS NOT NULL
    GROUP BY logged_by
)
SELECT
    mentor,
    CAST(logged AS DOUBLE) AS total_hours,
    CAST(refused AS DOUBLE) AS disapproved_hours,
    CAST(logged - refused AS DOUBLE) AS net_hours,
    allowed_hours,
    if(net_hours < allowed_hours, net_hours, allowed_hours) AS payable_hours
FROM paid
LEFT JOIN $mentor_allowances AS allowance USING (mentor)
