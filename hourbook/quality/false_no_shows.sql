SELECT
    trim(label, ' ') AS label_key,
    count(*) AS line_count,
    count(DISTINCT logged_by) AS mentor_count,
    coalesce(sum(hours) FILTER (billable <> 'Non Billable'), 0)::DOUBLE AS unbilled_hours
FROM $sheet_lines AS line
JOIN $audit_screening AS screened USING (line_id)
WHERE outcome = 'kept' AND is_no_show AND NOT regexp_matches(label, '(^|\PL)(no show|ns ?[123])')
GROUP BY label_key
