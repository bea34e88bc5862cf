-- midnight_crossing_sessions: reference query in DuckDB's dialect over the log chain.
SELECT session_id, min(session_date) AS session_date, min(src_ip) AS src_ip,
    min(user_agent) AS user_agent, min(session_event_count) AS session_event_count,
    count(*) FILTER (WHERE event_date > session_date) AS events_after_midnight,
    min(session_start_ts) AS session_start_ts, min(session_end_ts) AS session_end_ts
FROM sessionized WHERE CAST(session_end_ts AS DATE) > session_date GROUP BY session_id
