SELECT
    TRY_CAST(regexp_extract(entry_date, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS work_day,
    count(*) AS entry_count,
    count(DISTINCT date_trunc('week', make_timestamp(epoch_us(received_at)))) AS delivery_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM timesheet_export
GROUP BY work_day
