-- dq_out_of_range: reference query in DuckDB's dialect over the log chain.
SELECT session_date,
    count(*) FILTER (WHERE missing_referer_ratio < 0 OR missing_referer_ratio > 1) AS invalid_missing_referer_ratio_rows,
    count(*) FILTER (WHERE status_4xx_ratio < 0 OR status_4xx_ratio > 1) AS invalid_status_4xx_ratio_rows,
    count(*) FILTER (WHERE html_to_asset_ratio < 0) AS invalid_html_to_asset_ratio_rows,
    count(*) FILTER (WHERE requests_per_minute < 0) AS invalid_requests_per_minute_rows,
    count(*) FILTER (WHERE session_duration_sec < 0) AS invalid_session_duration_rows,
    count(*) FILTER (WHERE mean_inter_request_gap < 0) AS invalid_mean_gap_rows
FROM scored GROUP BY session_date
