-- duplicate_lines: reference query in DuckDB's dialect over the log chain.
SELECT sha256(raw_line) AS line_hash, count(*) AS copies,
    count(DISTINCT source_file) AS file_count, min(raw_line) AS raw_line
FROM access_lines GROUP BY sha256(raw_line) HAVING count(*) >= 2
