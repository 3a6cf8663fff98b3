WITH old_list AS (SELECT * FROM $prior_master_rows WHERE student_id IS NOT NULL),
new_list AS (SELECT * FROM $master_rows WHERE student_id IS NOT NULL),
assignment AS (
    SELECT
        mentor,
        was_assigned,
        is_assigned,
        student_id IN (SELECT student_id FROM old_list) AS was_listed,
        student_id IN (SELECT student_id FROM new_list) AS is_listed
    FROM (SELECT DISTINCT mentor, student_id, true AS was_assigned FROM old_list) AS earlier
    FULL JOIN (SELECT DISTINCT mentor, student_id, true AS is_assigned FROM new_list) AS later
        USING (mentor, student_id)
    WHERE mentor IS NOT NULL
)
SELECT
    mentor,
    count(was_assigned) AS students_before,
    count(is_assigned) AS students_now,
    count(*) FILTER (NOT was_listed) AS enrolled,
    count(*) FILTER (was_assigned IS NULL AND was_listed) AS moved_in,
    count(*) FILTER (NOT is_listed) AS departed,
    count(*) FILTER (is_assigned IS NULL AND is_listed) AS moved_out,
    CAST(2.5 * (students_now - students_before) AS DOUBLE) AS allowance_change
FROM assignment
GROUP BY mentor
