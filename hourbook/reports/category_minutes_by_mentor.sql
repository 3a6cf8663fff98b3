WITH line AS (
    SELECT logged_by, category, coalesce(duration_minutes, 0) AS minutes FROM $audit_timesheets
)
SELECT
    logged_by,
    sum(if(category = 'Student Session', minutes, 0))::BIGINT AS session_minutes,
    sum(if(category = 'Student Task', minutes, 0))::BIGINT AS task_minutes,
    sum(if(category = 'Whatsapp Communication', minutes, 0))::BIGINT AS chat_minutes,
    sum(if(category = 'Administrative Task', minutes, 0))::BIGINT AS admin_minutes,
    sum(if(category = 'No Show', minutes, 0))::BIGINT AS no_show_minutes,
    sum(minutes)::BIGINT
        - session_minutes - task_minutes - chat_minutes - admin_minutes - no_show_minutes
        AS other_minutes
FROM line
GROUP BY logged_by
