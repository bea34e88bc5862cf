-- daily_top_ips: reference query in DuckDB's dialect over the log chain.
SELECT event_date, ip_rank, src_ip, session_count FROM (
    SELECT session_date AS event_date, src_ip, count(*) AS session_count,
        CAST(row_number() OVER (PARTITION BY session_date ORDER BY count(*) DESC, src_ip ASC) AS INTEGER) AS ip_rank
    FROM scored WHERE risk_band <> 'benign' GROUP BY session_date, src_ip
) WHERE ip_rank <= 5
