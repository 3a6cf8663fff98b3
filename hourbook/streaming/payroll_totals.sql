WITH seen AS (
    SELECT logged_by AS mentor, max(received_at) AS last_received FROM entry_sheet GROUP BY ALL
)
SELECT
    mentor,
    worked::DOUBLE AS total_hours,
    allowed_hours,
    CAST(2.5 * student_count - worked AS DOUBLE) AS remaining_hours,
    if(total_hours < allowed_hours, total_hours, allowed_hours) AS payable_hours,
    last_received
FROM $worked_hours AS logged
JOIN seen USING (mentor)
LEFT JOIN $mentor_allowances AS allowance USING (mentor)
