WITH corrected AS MATERIALIZED (SELECT * EXCLUDE correction_count FROM $apply_corrections),
earlier AS $audit_timesheets,
later AS (
    WITH entry_sheet AS (SELECT *, NULL AS received_at FROM corrected)
    SELECT * FROM $audit_timesheets
)
SELECT
    coalesce(earlier.line_id, later.line_id) AS line_id,
    CASE
        WHEN later.line_id IS NULL THEN 'removed'
        WHEN earlier.line_id IS NULL THEN 'added'
        WHEN later.audit_remark IS NULL THEN 'cleared'
        WHEN earlier.audit_remark IS NULL THEN 'raised'
        ELSE 'changed'
    END AS change_kind,
    earlier.audit_remark AS remark_before,
    later.audit_remark AS remark_after
FROM earlier
FULL JOIN later ON later.line_id = earlier.line_id
WHERE earlier.line_id IS NULL
    OR later.line_id IS NULL
    OR earlier.audit_remark IS DISTINCT FROM later.audit_remark
