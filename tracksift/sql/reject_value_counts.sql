-- dq_distinct_values: reference query in DuckDB's dialect over the log chain.
SELECT r.dt, count(*) AS reject_rows, count(DISTINCT j.error_type) AS error_types,
    count(DISTINCT j.error_code) AS error_codes
FROM rejects j JOIN routed r ON r.source_file = j.source_file AND r.line_no = j.line_no AND r.raw_line = j.raw_line
WHERE r.error_type IS NULL GROUP BY r.dt
