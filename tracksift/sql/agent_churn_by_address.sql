-- actor_user_agent_churn: reference query in DuckDB's dialect over the log chain.
SELECT session_date, src_ip, count(DISTINCT {'ua': user_agent}) AS distinct_agents, count(*) AS sessions,
    count(*) FILTER (WHERE risk_band <> 'benign') AS flagged_sessions,
    count(*) FILTER (WHERE context_tag = 'known_bot_candidate') AS known_bot_sessions,
    CAST(max(rule_score) AS INTEGER) AS max_rule_score
FROM scored GROUP BY session_date, src_ip HAVING count(DISTINCT {'ua': user_agent}) >= 2
