-- Each logger's billable and non-billable hours together, as an exact decimal.
SELECT
    logged_by AS mentor,
    coalesce(sum(hours) FILTER (billable IN ('Billable', 'Non Billable')), 0) AS worked
FROM $sheet_lines
WHERE logged_by IS NOT NULL
GROUP BY logged_by
