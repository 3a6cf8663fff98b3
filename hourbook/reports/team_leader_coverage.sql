WITH held AS (SELECT ps_number, work_day FROM $sheet_lines WHERE is_session),
report AS (
    SELECT
        *,
        EXISTS (FROM held WHERE ps_number = student_id AND work_day = meeting_day) AS is_backed
    FROM $meeting_rows
)
SELECT
    team_leader,
    count(*) AS report_count,
    count(DISTINCT mentor_name) AS mentor_count,
    count(DISTINCT student_id) AS student_count,
    count(*) FILTER (is_backed) AS backed_count,
    backed_count / report_count AS backed_share
FROM report
GROUP BY team_leader
