-- session_gap_histogram: reference query in DuckDB's dialect over the log chain.
SELECT CASE WHEN bits = 0 THEN 0 ELSE CAST(1 AS BIGINT) << (bits - 1) END AS gap_from_sec,
    CASE WHEN bits = 0 THEN 0 ELSE (CAST(1 AS BIGINT) << bits) - 1 END AS gap_to_sec,
    is_known_bot_ua, gaps,
    gaps / sum(gaps) OVER (PARTITION BY is_known_bot_ua) AS share,
    sum(gaps) OVER (PARTITION BY is_known_bot_ua ORDER BY bits ROWS UNBOUNDED PRECEDING)
        / sum(gaps) OVER (PARTITION BY is_known_bot_ua) AS cumulative_share
FROM (
    SELECT bits, is_known_bot_ua, count(*) AS gaps
    FROM (
        SELECT CASE WHEN gap_from_prev_request_sec <= 0 THEN 0
                    ELSE length(bin(gap_from_prev_request_sec)) END AS bits,
            coalesce((SELECT bool_or(contains(lower(s.user_agent), a.p)) FROM bot_agents a), false) AS is_known_bot_ua
        FROM sessionized s WHERE gap_from_prev_request_sec IS NOT NULL
    )
    GROUP BY bits, is_known_bot_ua
)
