-- The working sheet with missing markers as null.
SELECT
    line_id, duration_minutes, duration_hours, received_at,
    if(
        COLUMNS(* EXCLUDE (line_id, duration_minutes, duration_hours, received_at))
            IN $missing_markers,
        NULL,
        COLUMNS(* EXCLUDE (line_id, duration_minutes, duration_hours, received_at))
    )
FROM entry_sheet
