-- benign_vs_high_risk: reference query in DuckDB's dialect over the log chain.
SELECT feature, benign, high_risk FROM (
SELECT 0 AS pos, 'Requests per minute' AS feature, CAST(round(CAST(avg(CASE WHEN risk_band = 'benign' THEN CAST(requests_per_minute AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS benign, CAST(round(CAST(avg(CASE WHEN risk_band = 'high' THEN CAST(requests_per_minute AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS high_risk FROM scored
UNION ALL
SELECT 1 AS pos, 'Inter-request gap (sec)' AS feature, CAST(round(CAST(avg(CASE WHEN risk_band = 'benign' THEN CAST(mean_inter_request_gap AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS benign, CAST(round(CAST(avg(CASE WHEN risk_band = 'high' THEN CAST(mean_inter_request_gap AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS high_risk FROM scored
UNION ALL
SELECT 2 AS pos, 'Unique paths' AS feature, CAST(round(CAST(avg(CASE WHEN risk_band = 'benign' THEN CAST(unique_paths AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS benign, CAST(round(CAST(avg(CASE WHEN risk_band = 'high' THEN CAST(unique_paths AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS high_risk FROM scored
UNION ALL
SELECT 3 AS pos, 'Missing referer ratio' AS feature, CAST(round(CAST(avg(CASE WHEN risk_band = 'benign' THEN CAST(missing_referer_ratio AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS benign, CAST(round(CAST(avg(CASE WHEN risk_band = 'high' THEN CAST(missing_referer_ratio AS DOUBLE) END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS high_risk FROM scored
) ORDER BY pos
