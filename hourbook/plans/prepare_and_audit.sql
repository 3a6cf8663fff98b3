SELECT * EXCLUDE (line_id, received_at) FROM $audited_export
