-- robots_fetchers: reference query in DuckDB's dialect over the log chain.
SELECT src_ip, user_agent, count(*) FILTER (WHERE is_robots_request) AS robots_requests,
    count(*) AS total_requests, min(event_time) FILTER (WHERE is_robots_request) AS first_robots_time,
    coalesce((SELECT bool_or(contains(lower(t.user_agent), a.p)) FROM bot_agents a), false) AS is_known_bot_ua
FROM typed_events t GROUP BY src_ip, user_agent HAVING count(*) FILTER (WHERE is_robots_request) > 0
