-- actor_daily_activity: reference query in DuckDB's dialect over the log chain.
SELECT session_date, src_ip, user_agent, count(*) AS sessions,
    CAST(sum(request_count) AS BIGINT) AS requests, count(*) FILTER (WHERE risk_band <> 'benign') AS flagged_sessions,
    CAST(max(rule_score) AS INTEGER) AS max_rule_score
FROM scored GROUP BY session_date, src_ip, user_agent
