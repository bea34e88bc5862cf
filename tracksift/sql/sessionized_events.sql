-- sessionize_log: reference query in DuckDB's dialect over the log chain.
SELECT source_file, line_no, event_time, event_date, src_ip, method, raw_path, path, path_template,
    query_string, protocol, status_code, bytes_sent, referer, user_agent, is_asset, asset_type, is_robots_request,
    line_hash, prev_event_time, gap_from_prev_request_sec, CAST(is_new_session AS INTEGER) AS is_new_session,
    session_sequence, event_order_in_session, session_id, session_date, session_event_count, session_start_ts,
    session_end_ts, session_duration_sec
FROM sessionized
