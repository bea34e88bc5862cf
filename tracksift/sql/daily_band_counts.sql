-- daily_band_distribution: reference query in DuckDB's dialect over the log chain.
SELECT session_date AS event_date, risk_band, count(*) AS session_count
FROM scored WHERE risk_band <> 'benign' GROUP BY session_date, risk_band
