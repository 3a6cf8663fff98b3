WITH billed AS (
    SELECT
        *,
        CAST(billable_hours::DECIMAL(24, 4) + non_billable_hours::DECIMAL(24, 4) AS DOUBLE)
            AS total_hours
    FROM (SELECT DISTINCT logged_by, regional_manager FROM $sheet_rows) AS post
    JOIN $mentor_billed_hours AS account ON mentor IS NOT DISTINCT FROM logged_by
)
SELECT
    mentor, mentor_status AS employment_type, regional_manager, student_count, allowed_hours,
    '' AS total_time, billable_hours, non_billable_hours, total_hours,
    if(total_hours < allowed_hours, total_hours, allowed_hours) AS payable_hours,
    coalesce(requested_hours, 0) AS requested_hours,
    '' AS total_payment, '' AS hq_remark
FROM billed
LEFT JOIN (SELECT DISTINCT mentor, mentor_status FROM $mentor_rows) AS staff USING (mentor)
LEFT JOIN $mentor_allowances AS allowance USING (mentor)
LEFT JOIN $requested_extra_hours AS request USING (mentor)
