SELECT * EXCLUDE received_at FROM $prepared_entries
