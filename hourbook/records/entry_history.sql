WITH fix AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY line_id ORDER BY corrected_at, correction_id) AS number
    FROM $correction_rows
    WHERE line_id IN (SELECT line_id FROM entry_sheet)
),
version AS (
    SELECT
        line_id, 0 AS number, NULL AS correction_id, false AS is_deleted,
        entry_label, duration_minutes, duration_hours, received_at AS valid_from
    FROM $sheet_rows
    WHERE line_id IN (SELECT line_id FROM fix)
    UNION ALL
    SELECT
        line_id, number, correction_id, is_deleted,
        entry_label, duration_minutes, duration_hours, corrected_at
    FROM fix
    WHERE NOT EXISTS (
        SELECT 1 FROM fix AS earlier
        WHERE earlier.line_id = fix.line_id AND earlier.number < fix.number AND earlier.is_deleted
    )
)
SELECT
    line_id,
    CAST(number AS INTEGER) AS version_no,
    correction_id,
    is_deleted,
    last_value(entry_label IGNORE NULLS) OVER history AS entry_label,
    last_value(duration_minutes IGNORE NULLS) OVER history AS duration_minutes,
    last_value(duration_hours IGNORE NULLS) OVER history AS duration_hours,
    valid_from,
    lead(valid_from) OVER history AS valid_to
FROM version
WINDOW history AS (PARTITION BY line_id ORDER BY number)
