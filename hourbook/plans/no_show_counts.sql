SELECT ps_number, count(*) AS no_show_count
FROM $absence_lines
GROUP BY ps_number
HAVING no_show_count > 2
