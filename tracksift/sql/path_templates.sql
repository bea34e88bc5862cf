-- path_template: reference query in DuckDB's dialect over the log chain.
SELECT DISTINCT path, path_template FROM typed_events
