WITH timed AS (
    SELECT line_id, trim(label, ' ') AS label_key, duration_minutes
    FROM $sheet_lines
    WHERE label IS NOT NULL AND duration_minutes > 0
),
quartile AS (
    SELECT
        label_key,
        list(duration_minutes ORDER BY duration_minutes)[(count(*) + 3) // 4] AS q1_minutes,
        list(duration_minutes ORDER BY duration_minutes)[(3 * count(*) + 3) // 4] AS q3_minutes
    FROM timed
    GROUP BY label_key
    HAVING count(*) >= 20
)
SELECT line_id, label_key, duration_minutes, q1_minutes, q3_minutes
FROM timed
JOIN quartile USING (label_key)
WHERE duration_minutes > q3_minutes + 3 * (q3_minutes - q1_minutes)
