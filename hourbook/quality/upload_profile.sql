WITH cell AS (
    SELECT 'timesheet_export' AS table_name, column_name, value
    FROM timesheet_export
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE received_at)))
    UNION ALL
    SELECT 'student_master', column_name, value
    FROM student_master UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mentors', column_name, value
    FROM mentors UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meeting_reports', column_name, value
    FROM meeting_reports
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE received_at)))
    UNION ALL SELECT 'extra_hours', 'mentor', mentor FROM extra_hours
    UNION ALL
    SELECT 'extra_hours', 'requested_hours', (requested_hours + 0)::VARCHAR FROM extra_hours
),
layout(table_name, names) AS (VALUES
    ('timesheet_export', [
        'student_first', 'student_last', 'entry_label', 'entry_date',
        'duration_minutes', 'duration_hours', 'billable', 'logged_by'
    ]),
    ('student_master', ['student_id', 'student_name', 'country', 'mentor']),
    ('mentors', ['mentor', 'regional_manager', 'mentor_status']),
    ('meeting_reports', ['student_id', 'mentor_name', 'team_leader', 'meeting_date']),
    ('extra_hours', ['mentor', 'requested_hours'])
)
SELECT
    table_name,
    column_name,
    count(cell.column_name) AS row_count,
    row_count - count(*) FILTER (value NOT IN $missing_markers) AS missing_count,
    count(*) FILTER (unicode(value[1]) IN (9, 32, 160) OR unicode(value[-1]) IN (9, 32, 160))
        AS padded_count,
    count(DISTINCT value) FILTER (value NOT IN $missing_markers) AS distinct_count
FROM (SELECT table_name, unnest(names) AS column_name FROM layout)
LEFT JOIN cell USING (table_name, column_name)
GROUP BY table_name, column_name
