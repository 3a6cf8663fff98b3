SELECT
    worked.*,
    regional_manager,
    if(
        total_hours > 8,
        'Part Time Mentor spent more than 8 hours on the students on this day. Please review',
        NULL
    ) AS hq_remark
FROM $mentor_day_hours AS worked
JOIN $mentor_rows AS staff ON mentor = logged_by AND mentor_status = 'Part Time'
