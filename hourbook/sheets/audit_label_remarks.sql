SELECT line_id, arg_min(remark, priority) FILTER (kind = 'label') AS remark
FROM $sheet_rows AS line
LEFT JOIN $broken_rules AS broken USING (line_id)
GROUP BY line_id
