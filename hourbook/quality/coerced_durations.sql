WITH export AS $export_rows,
odd(column_name, raw_text, number) AS (
    SELECT
        'duration_minutes',
        trim(duration_minutes, ' '),
        regexp_extract(duration_minutes, '^[[:space:]]*([+-]?\d+)', 1)
    FROM export
    WHERE NOT regexp_full_match(duration_minutes, ' *-?\d+ *')
    UNION ALL
    SELECT
        'duration_hours',
        trim(duration_hours, ' '),
        regexp_extract(duration_hours, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1)
    FROM export
    WHERE NOT regexp_full_match(duration_hours, ' *-?\d+(\.\d+)? *')
)
SELECT
    column_name,
    raw_text,
    coalesce(TRY_CAST(number AS DOUBLE), 0) AS taken_as,
    count(*) AS entry_count
FROM odd
GROUP BY ALL
