-- context_distribution: reference query in DuckDB's dialect over the log chain.
SELECT context_tag, count(*) AS session_count FROM scored GROUP BY context_tag
ORDER BY session_count DESC, context_tag
