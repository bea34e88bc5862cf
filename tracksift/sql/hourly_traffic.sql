-- hourly_traffic_profile: reference query in DuckDB's dialect over the log chain.
SELECT date_trunc('hour', event_time) AS hour, asset_type, count(*) AS requests,
    count(DISTINCT src_ip) AS distinct_ips, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes,
    count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS status_4xx,
    count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS status_5xx
FROM typed_events GROUP BY 1, 2
