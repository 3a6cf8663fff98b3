-- Each mentor with everyone at or above them, by the fewest steps.
WITH RECURSIVE link AS (
    SELECT mentor, min(regional_manager) AS manager
    FROM $mentor_rows
    WHERE mentor IS NOT NULL
    GROUP BY mentor
),
chain(mentor, manager, superior, path) AS (
    SELECT mentor, manager, mentor, [mentor] FROM link
    UNION ALL
    SELECT chain.mentor, chain.manager, link.manager, list_append(path, link.manager)
    FROM chain
    JOIN link ON link.mentor = superior
    WHERE NOT list_contains(path, link.manager)
)
SELECT
    mentor,
    manager,
    superior,
    len(path) - 1 AS steps,
    superior NOT IN (SELECT mentor FROM link WHERE manager IS NOT NULL) AS is_top
FROM chain
