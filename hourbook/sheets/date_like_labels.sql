WITH form AS (
    SELECT
        '([01]\d|2[0-4]):[0-5]\d(:[0-5]\d(\.\d+)?)? *([Zz]|[+-](0\d|1[0-4]):[0-5]\d)? *' AS clock,
        '-?\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])[ T]*' AS calendar
)
SELECT entry_label, count(*) AS line_count
FROM $sheet_lines
GROUP BY entry_label, label
HAVING regexp_full_match(entry_label, (SELECT clock FROM form))
    OR regexp_full_match(entry_label, (SELECT calendar || '(' || clock || ')?' FROM form))
    OR label = 'now'
    OR (
        regexp_full_match(entry_label, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND TRY_CAST(entry_label AS DOUBLE) >= 0
        AND TRY_CAST(entry_label AS DOUBLE) < 5373484.5
    )
