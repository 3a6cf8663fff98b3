WITH logger AS (
    SELECT logged_by, count(*) AS entry_count
    FROM $cleaned_entries
    WHERE logged_by IS NOT NULL
    GROUP BY logged_by
),
matched AS (
    SELECT
        logged_by,
        entry_count,
        count(*) FILTER (mentor = logged_by) AS exact,
        count(*) FILTER (translate(mentor, $ASCII_CASE) = translate(logged_by, $ASCII_CASE))
            AS any_case,
        count(mentor) AS padded
    FROM logger
    LEFT JOIN $mentor_rows AS staff
        ON translate(trim(mentor, ' '), $ASCII_CASE) = translate(logged_by, $ASCII_CASE)
    GROUP BY logged_by, entry_count
)
SELECT
    logged_by,
    CASE
        WHEN exact > 0 THEN 'exact'
        WHEN any_case > 0 THEN 'case_only'
        WHEN padded > 0 THEN 'padded'
        ELSE 'unknown'
    END AS match_kind,
    coalesce(nullif(exact, 0), nullif(any_case, 0), padded) AS mentor_rows,
    entry_count
FROM matched
