WITH corrected AS MATERIALIZED (SELECT * EXCLUDE correction_count FROM $apply_corrections)
SELECT *
FROM (
    WITH entry_sheet AS (SELECT *, NULL AS received_at FROM corrected)
    SELECT * FROM $audit_timesheets
)
