-- daily_risk_counts: reference query in DuckDB's dialect over the log chain.
SELECT session_date AS event_date, count(*) AS suspicious_session_count,
    count(*) FILTER (WHERE risk_band = 'high') AS high_risk_session_count,
    count(*) FILTER (WHERE risk_band = 'medium') AS medium_risk_session_count,
    count(*) FILTER (WHERE risk_band = 'low') AS low_risk_session_count
FROM scored WHERE risk_band <> 'benign' GROUP BY session_date
