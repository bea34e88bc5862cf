-- enrich_sessions_log: reference query in DuckDB's dialect over the log chain.
SELECT * FROM enriched
