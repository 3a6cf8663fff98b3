SELECT
    regional_manager,
    audit_remark,
    count(*) AS line_count,
    count(DISTINCT logged_by) AS mentor_count,
    coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY regional_manager) AS line_share
FROM $audit_timesheets
GROUP BY regional_manager, audit_remark
