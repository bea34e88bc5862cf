-- session_features_log: reference query in DuckDB's dialect over the log chain.
SELECT session_id, session_date, src_ip, user_agent, session_start_ts, request_count, requests_per_minute,
    session_duration_sec, unique_paths, unique_path_templates, missing_referer_ratio, html_to_asset_ratio,
    status_4xx_ratio, mean_inter_request_gap FROM features
