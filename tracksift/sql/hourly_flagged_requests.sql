-- hourly_flagged_share: reference query in DuckDB's dialect over the log chain.
SELECT date_trunc('hour', e.event_time) AS hour, count(*) AS requests,
    count(*) FILTER (WHERE s.risk_band <> 'benign') AS flagged_requests,
    count(*) FILTER (WHERE s.risk_band <> 'benign') / CAST(count(*) AS DOUBLE) AS flagged_share
FROM sessionized e JOIN scored s USING (session_id) GROUP BY 1
