SELECT student_id, student_name, mentor_name, team_leader, country, meeting_date, advising_hours
FROM $student_hours AS student
LEFT JOIN $meeting_rows AS meeting USING (student_id)
