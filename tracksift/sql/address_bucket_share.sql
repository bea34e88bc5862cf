-- ip_bucket_share: reference query in DuckDB's dialect over the log chain.
SELECT suspicious_sessions_bucket, ip_count,
    CAST(round(CAST(100.0 * ip_count / sum(ip_count) OVER () AS DECIMAL(38, 10)), 2) AS DOUBLE) AS percentage
FROM (SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10'
        WHEN n <= 20 THEN '11-20' ELSE '20+' END AS suspicious_sessions_bucket, count(*) AS ip_count
    FROM (SELECT src_ip, count(*) AS n FROM scored WHERE risk_band IN ('medium', 'high') GROUP BY src_ip)
    GROUP BY 1) ORDER BY CASE suspicious_sessions_bucket WHEN '1' THEN 0 WHEN '2-5' THEN 1 WHEN '6-10' THEN 2 WHEN '11-20' THEN 3 ELSE 4 END
