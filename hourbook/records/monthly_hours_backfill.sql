SELECT
    strftime(work_day, '%Y-%m') AS pay_month,
    logged_by,
    count(*) AS line_count,
    CAST(coalesce(sum(hours) FILTER (billable = 'Billable'), 0) AS DOUBLE) AS billable_hours,
    CAST(coalesce(sum(hours) FILTER (billable = 'Non Billable'), 0) AS DOUBLE) AS non_billable_hours
FROM $sheet_lines
GROUP BY ALL
