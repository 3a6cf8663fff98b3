WITH entry_sheet AS MATERIALIZED $audited_export
SELECT * FROM $mentor_payroll
