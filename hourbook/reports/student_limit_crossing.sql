WITH running AS (
    SELECT
        ps_number,
        line_id,
        work_day,
        sum(coalesce(hours, 0)) OVER so_far AS running,
        count(*) OVER student - row_number() OVER so_far AS lines_after,
        sum(hours) OVER student AS final
    FROM $counting_lines
    WINDOW
        student AS (PARTITION BY ps_number),
        so_far AS (PARTITION BY ps_number ORDER BY work_day NULLS LAST, line_id)
)
SELECT
    ps_number, line_id, work_day,
    running::DOUBLE AS running_hours, lines_after, final::DOUBLE AS final_hours
FROM running
WHERE running > 3.5
QUALIFY lines_after = max(lines_after) OVER (PARTITION BY ps_number)
