WITH listed AS (
    SELECT
        student_id,
        translate(trim(student_name, ' '), $ASCII_CASE) AS name_key,
        translate(trim(mentor, ' '), $ASCII_CASE) AS mentor_key
    FROM $master_rows
),
earlier AS (
    SELECT student_id, translate(trim(student_name, ' '), $ASCII_CASE) AS name_key
    FROM $prior_master_rows
),
logged AS (
    SELECT
        translate(student_full_name, $ASCII_CASE) AS name_key,
        translate(logged_by, $ASCII_CASE) AS logger_key,
        count(*) AS entry_count
    FROM $cleaned_entries
    GROUP BY ALL
),
candidates AS (
    SELECT
        logged.*,
        named.student_id,
        EXISTS (
            FROM listed
            WHERE listed.student_id = named.student_id AND mentor_key = logged.logger_key
        ) AS is_own,
        EXISTS (
            FROM earlier
            WHERE earlier.student_id = named.student_id AND earlier.name_key = named.name_key
        ) AS was_listed
    FROM logged
    JOIN (SELECT DISTINCT name_key, student_id FROM listed) AS named USING (name_key)
    WHERE named.student_id IS NOT NULL AND NOT contains(logged.name_key, 'additional hour')
),
narrowed AS (
    SELECT *, is_own OR NOT bool_or(is_own) OVER (PARTITION BY name_key, logger_key) AS is_left
    FROM candidates
),
judged AS (
    SELECT
        name_key, logger_key, entry_count,
        count(*) AS candidate_count,
        list(student_id) FILTER (is_left) AS after_first,
        list(student_id) FILTER (is_left AND was_listed) AS after_second
    FROM narrowed
    GROUP BY ALL
)
SELECT
    name_key, logger_key, entry_count, candidate_count,
    CASE 1 WHEN len(after_first) THEN after_first[1] WHEN len(after_second) THEN after_second[1] END
        AS student_id,
    CASE 1
        WHEN len(after_first) THEN 'caseload'
        WHEN len(after_second) THEN 'prior_list'
        ELSE 'unresolved'
    END AS basis
FROM judged
WHERE candidate_count > 1
