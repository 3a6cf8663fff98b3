SELECT
    line.category AS given_category,
    audited.category AS audit_category,
    count(*) AS line_count,
    coalesce(sum(line.duration_minutes), 0)::BIGINT AS total_minutes
FROM entry_sheet AS line
JOIN $audit_timesheets AS audited USING (line_id)
WHERE line.category IN (
    'Student Session', 'Student Task', 'Whatsapp Communication', 'Administrative Task', 'No Show'
)
GROUP BY ALL
