-- top_quarantine_errors: reference query in DuckDB's dialect over the log chain.
SELECT error_type, error_count, total_rejects FROM (
    SELECT j.error_type, count(*) AS error_count, sum(count(*)) OVER () AS total_rejects
    FROM rejects j JOIN routed r ON r.source_file = j.source_file AND r.line_no = j.line_no AND r.raw_line = j.raw_line
    WHERE r.error_type IS NULL GROUP BY j.error_type
) ORDER BY error_count DESC, error_type LIMIT 20
