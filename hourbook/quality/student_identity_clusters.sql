WITH RECURSIVE listed AS (
    SELECT DISTINCT student_id, translate(trim(student_name, ' '), $ASCII_CASE) AS name
    FROM (SELECT * FROM $master_rows UNION ALL SELECT * FROM $prior_master_rows)
    WHERE student_id IS NOT NULL
),
link AS (
    SELECT one.student_id AS source, other.student_id AS target
    FROM listed AS one
    JOIN listed AS other USING (name)
    WHERE name <> ''
),
reach(student_id, reached) AS (
    SELECT student_id, student_id FROM listed
    UNION
    SELECT student_id, target FROM reach JOIN link ON source = reached
)
SELECT student_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY student_id
