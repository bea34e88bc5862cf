-- dq_nulls: reference query in DuckDB's dialect over the log chain.
SELECT e.event_date, e.null_event_time, e.null_src_ip, e.null_method, e.null_path,
    coalesce(s.null_session_id, 0) AS null_session_id
FROM (SELECT event_date, count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
        count(*) FILTER (WHERE src_ip IS NULL) AS null_src_ip, count(*) FILTER (WHERE method IS NULL) AS null_method,
        count(*) FILTER (WHERE path IS NULL) AS null_path FROM typed_events GROUP BY event_date) e
LEFT JOIN (SELECT event_date, count(*) FILTER (WHERE session_id IS NULL) AS null_session_id
        FROM sessionized GROUP BY event_date) s ON e.event_date = s.event_date
