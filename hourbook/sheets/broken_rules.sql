-- One row per line and per label or entry rule that it breaks. A lower priority number wins.
WITH line AS (
    SELECT
        *,
        coalesce(logged_by IN $exempt_names, false) AS is_exempt,
        entry_label IN (SELECT entry_label FROM $date_like_labels) AS is_blank
    FROM $sheet_lines
),
profiled AS (
    SELECT *, if(is_exempt, 'administrative profile', translate(ps_number, $ASCII_CASE)) AS profile
    FROM line
),
tested AS (
    SELECT
        line_id,
        length(trim(entry_label, ' ')) > 15 AND (
            is_no_show
            OR category = 'No Show' AND (profile IS NULL OR contains(profile, 'administrative'))
        ) AS long_no_show_label,
        label = 'missed meeting' AS missed_meeting_label,
        (label = 'mpr' OR contains(label, 'report'))
            AND NOT contains(profile, 'administrative profile') AS report_outside_admin,
        regexp_matches(label, 'student task|student comm')
            AND contains(profile, 'administrative profile') AS task_in_admin,
        contains(label, 'no response') AND duration_minutes > 0 AS no_response_minutes,
        is_no_show AND duration_minutes > 20 AS long_no_show,
        logged_by IS NOT NULL AND NOT is_exempt AND NOT is_student
            AND regexp_matches(label, 'ps[2345]') AS student_id_in_admin,
        is_blank AS blank_entry,
        contains(label, '(date)') AS dummy_entry,
        regexp_matches(label, 'april|may|july') AS other_month,
        duration_hours > 12 AS am_pm
    FROM profiled
),
rule(priority, kind, finding, remark) AS (VALUES
    (1, 'label', 'long_no_show_label', 'Please adjust the entry label as per SOP'),
    (2, 'label', 'missed_meeting_label', 'Rectify the entry label as per SOP'),
    (3, 'label', 'report_outside_admin', 'Reporting needs to be in Admin Profile'),
    (4, 'label', 'task_in_admin', 'Student task booked in admin profile. Please rectify'),
    (5, 'label', 'no_response_minutes', 'Rectify the minutes entered for no response'),
    (7, 'entry', 'long_no_show', 'No show > 20 min - Disapproved for payment'),
    (8, 'entry', 'student_id_in_admin', 'Student task booked in admin profile. Please rectify'),
    (9, 'entry', 'blank_entry', 'Blank entry - Please delete'),
    (10, 'entry', 'dummy_entry', 'Dummy entry - Disapproved for payment'),
    (11, 'entry', 'other_month', 'Task pertaining to previous or next month will not be paid'),
    (12, 'entry', 'am_pm', 'Please rectify the AM/PM Error')
)
SELECT line_id, priority, kind, finding, remark
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE line_id) INTO NAME finding VALUE is_broken)
JOIN rule USING (finding)
WHERE is_broken
