SELECT
    logged_by AS mentor,
    CAST(sum(if(billable = 'Billable', hours, 0)) AS DOUBLE) AS billable_hours,
    CAST(sum(if(billable = 'Non Billable', hours, 0)) AS DOUBLE) AS non_billable_hours
FROM $sheet_lines
GROUP BY logged_by
