-- split_target: reference query in DuckDB's dialect over the log chain.
SELECT DISTINCT r.target AS target,
    CASE WHEN target_ok THEN path0 END AS path,
    CASE WHEN target_ok THEN query0 END AS query_string,
    target_ok AS ok
FROM tagged WHERE line_ok AND ts IS NOT NULL AND req_ok
