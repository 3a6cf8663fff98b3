-- The export with missing markers as null.
SELECT
    if(COLUMNS(* EXCLUDE received_at) IN $missing_markers, NULL, COLUMNS(* EXCLUDE received_at)),
    received_at
FROM timesheet_export
