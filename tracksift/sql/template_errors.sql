-- template_error_hotspots: reference query in DuckDB's dialect over the log chain.
SELECT path_template, count(*) AS requests,
    count(DISTINCT {'ip': src_ip, 'ua': user_agent}) AS actors,
    count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS status_4xx,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS status_5xx,
    CAST(count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS DOUBLE) / count(*) AS share_4xx
FROM typed_events GROUP BY path_template
