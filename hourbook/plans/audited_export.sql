-- The audit of the prepared export, in the columns of a working sheet.
WITH entry_sheet AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, * FROM $prepared_entries
)
SELECT *, NULL AS received_at FROM $audit_timesheets
