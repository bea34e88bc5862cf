-- bot_traffic_share_daily: reference query in DuckDB's dialect over the log chain.
SELECT session_date, context_tag, risk_band, count(*) AS sessions,
    CAST(sum(request_count) AS BIGINT) AS requests,
    CAST(sum(request_count) AS DOUBLE) / sum(sum(request_count)) OVER (PARTITION BY session_date) AS request_share
FROM scored GROUP BY session_date, context_tag, risk_band
