-- late_arrivals: reference query in DuckDB's dialect over the log chain.
SELECT e.event_date, count(*) AS events,
    count(*) FILTER (WHERE f.received_at >= CAST(e.event_date + INTERVAL 1 DAY AS TIMESTAMP)) AS late_events,
    CAST(trunc(max(epoch_us(f.received_at) - epoch_us(e.event_time)) / 1000000) AS BIGINT) AS max_delay_sec,
    max(f.received_at) AS last_received_at
FROM typed_events e LEFT JOIN (SELECT source_file, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at FROM log_files) f
    ON e.source_file = f.source_file
GROUP BY e.event_date
