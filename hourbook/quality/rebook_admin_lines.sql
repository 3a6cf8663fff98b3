WITH citing AS (
    SELECT
        line_id, logged_by, hours,
        list_intersect(
            list_transform(regexp_extract_all(label, 'ps[2-5][0-9]*'), lambda id: upper(id)),
            (SELECT coalesce(list(student_id), []) FROM $master_rows)
        ) AS known
    FROM $sheet_lines
    WHERE line_id IN (SELECT line_id FROM $audit_all_findings WHERE finding = 'student_id_in_admin')
),
misbooked AS (SELECT *, if(len(known) = 1, known[1], NULL) AS student_id FROM citing),
booked AS (SELECT ps_number AS student_id, sum(hours) AS total FROM $counting_lines GROUP BY ALL),
students AS (
    SELECT
        student_id,
        coalesce(any_value(total), 0) AS earlier,
        earlier + coalesce(sum(hours), 0) AS later
    FROM misbooked
    LEFT JOIN booked USING (student_id)
    GROUP BY student_id
)
SELECT
    line_id,
    logged_by,
    CASE len(known) WHEN 0 THEN 'unknown' WHEN 1 THEN 'rebooked' ELSE 'ambiguous' END AS outcome,
    student_id,
    earlier::DOUBLE AS hours_before,
    later::DOUBLE AS hours_after,
    later > 3.5 AND earlier <= 3.5 AS newly_over
FROM misbooked
LEFT JOIN students USING (student_id)
