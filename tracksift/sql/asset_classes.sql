-- classify_asset: reference query in DuckDB's dialect over the log chain.
SELECT DISTINCT path, is_asset, asset_type, is_robots_request FROM typed_events
