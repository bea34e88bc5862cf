-- dq_invalid_values: reference query in DuckDB's dialect over the log chain.
SELECT session_date,
    count(*) FILTER (WHERE risk_band NOT IN ('high', 'medium', 'low', 'benign')) AS invalid_risk_band_rows,
    count(*) FILTER (WHERE context_tag NOT IN ('known_bot_candidate', 'unresolved_host', 'no_context_signal')) AS invalid_context_tag_rows
FROM scored GROUP BY session_date
