SELECT * EXCLUDE received_at, min(received_at) AS first_received, count(*) AS copy_count
FROM $export_rows
GROUP BY ALL
