-- dq_row_counts: reference query in DuckDB's dialect over the log chain.
SELECT 'routed_lines' AS dataset, dt AS date, count(*) AS rows FROM routed WHERE error_type IS NULL GROUP BY dt
UNION ALL SELECT 'raw_rejects', NULL, count(*) FROM routed WHERE error_type IS NOT NULL HAVING count(*) > 0
UNION ALL SELECT 'events', event_date, count(*) FROM typed_events GROUP BY event_date
UNION ALL SELECT 'sessionized_events', session_date, count(*) FROM sessionized GROUP BY session_date
UNION ALL SELECT 'session_features', session_date, count(*) FROM features GROUP BY session_date
UNION ALL SELECT 'scored_sessions', session_date, count(*) FROM scored GROUP BY session_date
UNION ALL SELECT 'flagged_sessions', session_date, count(*) FROM scored WHERE risk_band <> 'benign' GROUP BY session_date
