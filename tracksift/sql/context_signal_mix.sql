-- context_signal_mix: reference query in DuckDB's dialect over the log chain.
SELECT risk_band, total_sessions,
    known_bot_candidate, CAST(round(CAST(100.0 * known_bot_candidate / total_sessions AS DECIMAL(38, 10)), 2) AS DOUBLE) AS known_bot_pct,
    unresolved_host, CAST(round(CAST(100.0 * unresolved_host / total_sessions AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unresolved_host_pct,
    no_context_signal, CAST(round(CAST(100.0 * no_context_signal / total_sessions AS DECIMAL(38, 10)), 2) AS DOUBLE) AS no_context_signal_pct
FROM (
    SELECT risk_band, count(*) AS total_sessions,
        count(*) FILTER (WHERE context_tag = 'known_bot_candidate') AS known_bot_candidate,
        count(*) FILTER (WHERE context_tag = 'unresolved_host') AS unresolved_host,
        count(*) FILTER (WHERE context_tag = 'no_context_signal') AS no_context_signal
    FROM scored GROUP BY risk_band
)
ORDER BY CASE risk_band WHEN 'benign' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 4 END, risk_band
