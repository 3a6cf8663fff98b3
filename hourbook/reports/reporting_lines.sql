SELECT
    mentor,
    manager,
    max(superior) FILTER (is_top) AS top_manager,
    CAST(max(steps) FILTER (is_top) AS INTEGER) AS depth,
    NOT bool_or(is_top) AS loops
FROM $chains_of_command
GROUP BY mentor, manager
