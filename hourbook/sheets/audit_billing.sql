SELECT
    line_id,
    if(logged_by IN $exempt_names, logged_by || ' - Administrative Profile', ps_number)
        AS ps_number,
    CASE
        WHEN is_no_show OR billable = 'Non Billable' THEN 'Non Billable'
        WHEN billable IS NOT NULL THEN 'Billable'
    END AS billable
FROM $sheet_lines
