-- The lines of part-time mentors who are not exempt.
SELECT *
FROM $sheet_lines
WHERE logged_by NOT IN $exempt_names
    AND logged_by IN (SELECT mentor FROM $mentor_rows WHERE mentor_status = 'Part Time')
