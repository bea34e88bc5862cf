-- risk_distribution: reference query in DuckDB's dialect over the log chain.
SELECT risk_band, count(*) AS session_count FROM scored GROUP BY risk_band
ORDER BY CASE risk_band WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 WHEN 'benign' THEN 3 ELSE 4 END, risk_band
