WITH entry AS $cleaned_entries,
listing(roster, name, value) AS (
    SELECT 'student', trim(student_name, ' '), student_id FROM $master_rows
    UNION ALL SELECT 'mentor', mentor, regional_manager FROM $mentor_rows
),
mention(roster, name) AS (
    SELECT 'student', student_full_name FROM entry
    UNION ALL SELECT 'mentor', logged_by FROM entry
),
listed AS (
    SELECT
        roster,
        translate(name, $ASCII_CASE) AS name_key,
        count(*) AS roster_rows,
        count(DISTINCT value) AS distinct_values
    FROM listing
    GROUP BY ALL
),
logged AS (
    SELECT roster, translate(name, $ASCII_CASE) AS name_key, count(*) AS entry_count
    FROM mention
    GROUP BY ALL
)
SELECT *, entry_count * (roster_rows - 1) AS extra_rows
FROM listed
JOIN logged USING (roster, name_key)
WHERE roster_rows >= 2
