WITH items AS (
    SELECT
        line_id,
        logged_by AS mentor,
        row_number() OVER statement AS item_no,
        work_day,
        coalesce(hours, 0) AS own,
        sum(coalesce(hours, 0)) OVER statement AS running
    FROM $sheet_lines
    WHERE logged_by IS NOT NULL AND billable IN ('Billable', 'Non Billable')
    WINDOW statement AS (PARTITION BY logged_by ORDER BY work_day NULLS LAST, line_id)
),
capped AS (
    SELECT *, allowed_hours::DECIMAL(24, 4) AS cap, if(running < cap, running, cap) AS so_far
    FROM items
    LEFT JOIN $mentor_allowances AS allowances USING (mentor)
),
paid AS (
    SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY mentor ORDER BY item_no) AS change
    FROM capped
)
SELECT
    line_id, mentor, item_no, work_day,
    own::DOUBLE AS line_hours,
    running::DOUBLE AS running_hours,
    allowed_hours,
    change::DOUBLE AS paid_hours,
    (own - change)::DOUBLE AS unpaid_hours
FROM paid
