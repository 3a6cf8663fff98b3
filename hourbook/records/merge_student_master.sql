WITH known AS (
    SELECT student_id, min(trim(COLUMNS(* EXCLUDE student_id), ' '))
    FROM $prior_master_rows
    WHERE student_id IS NOT NULL
    GROUP BY student_id
),
listed AS (
    SELECT student_id, min(trim(COLUMNS(* EXCLUDE student_id), ' '))
    FROM $master_rows
    WHERE student_id IS NOT NULL
    GROUP BY student_id
)
SELECT
    coalesce(listed.student_id, known.student_id) AS student_id,
    coalesce(listed.student_name, known.student_name) AS student_name,
    coalesce(listed.country, known.country) AS country,
    coalesce(listed.mentor, known.mentor) AS mentor,
    CASE
        WHEN known.student_id IS NULL THEN 'inserted'
        WHEN listed.student_id IS NULL THEN 'retired'
        WHEN listed.student_name IS NOT NULL
                AND listed.student_name IS DISTINCT FROM known.student_name
            OR listed.country IS NOT NULL AND listed.country IS DISTINCT FROM known.country
            OR listed.mentor IS NOT NULL AND listed.mentor IS DISTINCT FROM known.mentor
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM known
FULL JOIN listed ON listed.student_id = known.student_id
