SELECT
    mentor,
    count(*) AS row_count,
    payable_hours,
    CAST(payable_hours::DECIMAL(18, 4) * (row_count - 1) AS DOUBLE) AS excess_hours
FROM $mentor_payroll
WHERE mentor IS NOT NULL
GROUP BY mentor, payable_hours
HAVING row_count > 1
