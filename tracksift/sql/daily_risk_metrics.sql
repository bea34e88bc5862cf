-- dq_risk_metrics: reference query in DuckDB's dialect over the log chain.
SELECT session_date,
    count(*) FILTER (WHERE risk_band = 'high') AS high_risk_rows,
    count(*) FILTER (WHERE risk_band = 'medium') AS medium_risk_rows,
    count(*) FILTER (WHERE risk_band = 'low') AS low_risk_rows,
    count(*) FILTER (WHERE risk_band = 'benign') AS benign_rows,
    count(*) FILTER (WHERE risk_band <> 'benign') AS flagged_session_rows,
    CAST(round_even(CAST(100.0 * count(*) FILTER (WHERE risk_band <> 'benign') / greatest(count(*), 1) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS non_benign_ratio_pct
FROM scored GROUP BY session_date
