-- dq_duplicates: reference query in DuckDB's dialect over the log chain.
SELECT 'events' AS dataset, event_date AS date, count(*) AS rows, count(*) - count(DISTINCT {'k': line_hash}) AS duplicate_rows FROM typed_events GROUP BY event_date
UNION ALL SELECT 'session_features', session_date, count(*), count(*) - count(DISTINCT {'k': session_id}) FROM features GROUP BY session_date
UNION ALL SELECT 'enriched_sessions', session_date, count(*), count(*) - count(DISTINCT {'k': session_id}) FROM enriched GROUP BY session_date
UNION ALL SELECT 'scored_sessions', session_date, count(*), count(*) - count(DISTINCT {'k': session_id}) FROM scored GROUP BY session_date
