SELECT line_id, coalesce(arg_min(remark, priority) FILTER (kind = 'entry'), audit_remark) AS remark
FROM $sheet_rows AS line
LEFT JOIN $broken_rules AS broken USING (line_id)
GROUP BY line_id, audit_remark
