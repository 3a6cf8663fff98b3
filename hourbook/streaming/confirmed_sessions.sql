SELECT
    line_id,
    student_id,
    meeting_day,
    team_leader,
    line.received_at AS logged_at,
    report.received_at AS reported_at
FROM $sheet_lines AS line
JOIN $meeting_rows AS report ON student_id = ps_number AND meeting_day = work_day
WHERE is_session
    AND abs(epoch_us(line.received_at) - epoch_us(report.received_at))
        <= epoch_us(INTERVAL 72 HOURS)
