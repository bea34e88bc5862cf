-- session_drilldown: reference query in DuckDB's dialect over the log chain.
SELECT event_order_in_session, event_time, path_template, status_code, referer
FROM sessionized
WHERE session_id = (SELECT session_id FROM scored WHERE risk_band <> 'benign'
                    ORDER BY rule_score DESC, requests_per_minute DESC, session_date, session_id LIMIT 1)
ORDER BY event_time, line_hash, source_file, line_no LIMIT 10
