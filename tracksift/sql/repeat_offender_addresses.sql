-- repeat_offender_ips: reference query in DuckDB's dialect over the log chain.
SELECT src_ip, count(DISTINCT session_date) AS days_flagged, count(*) AS flagged_sessions,
    min(session_date) AS first_date, max(session_date) AS last_date,
    count(*) FILTER (WHERE risk_band = 'high') AS high_sessions
FROM scored WHERE risk_band <> 'benign' GROUP BY src_ip HAVING count(DISTINCT session_date) >= 2
