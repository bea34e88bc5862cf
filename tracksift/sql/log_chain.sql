-- Common table expressions for the whole-log chain, in DuckDB's dialect:
-- parsed lines, events, rejects, routing tags, sessions, session features,
-- cleaned hostname lookup, context and scores.  Reads the tables
-- access_lines, log_files, host_lookup and bot_signatures.
fields AS (
    SELECT source_file, line_no, raw_line,
        regexp_full_match(raw_line, '\s*(\S+)\s+(\S+)\s+(\S+)\s+\[([^\]]+)\]\s+"([^"]*)"\s+(\d{3})\s+(\S+)\s+"([^"]*)"\s+"([^"]*)"(?:\s+"([^"]*)")?\s*') AS line_ok,
        regexp_extract(raw_line, '^\s*(\S+)\s+(\S+)\s+(\S+)\s+\[([^\]]+)\]\s+"([^"]*)"\s+(\d{3})\s+(\S+)\s+"([^"]*)"\s+"([^"]*)"(?:\s+"([^"]*)")?\s*$',
            ['ip', 'ident', 'usr', 'tok', 'req', 'status', 'nbytes', 'ref', 'ua', 'extra']) AS g
    FROM access_lines
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(g.tok, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
             THEN try_strptime(g.tok, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS ts,
        regexp_full_match(g.req, '\s*([A-Z]+)\s+(\S+)(?:\s+(HTTP/\d.\d))?\s*') AS req_ok,
        regexp_extract(g.req, '^\s*([A-Z]+)\s+(\S+)(?:\s+(HTTP/\d.\d))?\s*$', ['method', 'target', 'protocol']) AS r,
        g.nbytes = '-' OR (regexp_full_match(g.nbytes, '[0-9]+') AND TRY_CAST(g.nbytes AS BIGINT) IS NOT NULL) AS bytes_ok
    FROM fields
),
split1 AS (
    SELECT *, split_part(r.target, '#', 1) AS nf FROM checked
),
split2 AS (
    SELECT *, strpos(nf, '?') AS qpos,
        regexp_replace(split_part(nf, '?', 1), '^[A-Za-z][A-Za-z0-9+.\-]*:', '') AS ns
    FROM split1
),
split3 AS (
    SELECT *,
        NOT starts_with(ns, '//')
            OR contains(regexp_extract(ns, '^//([^/]*)', 1), '[') = contains(regexp_extract(ns, '^//([^/]*)', 1), ']') AS target_ok,
        regexp_replace(CASE WHEN starts_with(ns, '//') THEN regexp_replace(ns, '^//[^/]*', '') ELSE ns END,
            CASE WHEN ns = split_part(nf, '?', 1) OR regexp_matches(nf,
                '(?i)^(ftp|hdl|prospero|http|imap|https|shttp|rtsp|rtsps|rtspu|sip|sips|mms|sftp|tel):')
            THEN ';[^/]*$' ELSE '$' END, '') AS np
    FROM split2
),
tagged AS (
    SELECT *,
        CASE WHEN NOT line_ok THEN 'bad_line'
             WHEN ts IS NULL THEN 'bad_timestamp'
             WHEN NOT req_ok THEN 'bad_request'
             WHEN NOT target_ok THEN 'bad_target'
             WHEN NOT bytes_ok THEN 'bad_bytes' END AS error_code,
        CASE WHEN np = '' THEN '/' ELSE np END AS path0,
        CASE WHEN qpos > 0 THEN NULLIF(substr(nf, qpos + 1), '') END AS query0
    FROM split3
),
templated AS (
    SELECT *,
        CASE WHEN regexp_replace(path0, '^/+|/+$', '', 'g') = '' THEN '/'
             ELSE '/' || array_to_string(list_transform(string_split(regexp_replace(path0, '^/+|/+$', '', 'g'), '/'),
                    lambda s: CASE WHEN regexp_full_match(s, '\p{Nd}+') OR regexp_full_match(s, '[0-9a-fA-F]{8,}') THEN '{id}' ELSE s END), '/')
        END AS generic,
        lower(path0) AS low
    FROM tagged WHERE error_code IS NULL
),
events AS (
    SELECT source_file, line_no, ts AS event_time, CAST(ts AS DATE) AS event_date,
        g.ip AS src_ip, r.method AS method, r.target AS raw_path, path0 AS path,
        CASE WHEN starts_with(generic, '/filter/') THEN '/filter/{filter_expr}'
             WHEN starts_with(generic, '/m/filter/') THEN '/m/filter/{filter_expr}'
             WHEN starts_with(generic, '/product/') THEN '/product/{product_detail}'
             WHEN starts_with(generic, '/m/product/') THEN '/m/product/{product_detail}'
             ELSE generic END AS path_template,
        query0 AS query_string, NULLIF(r.protocol, '') AS protocol,
        TRY_CAST(g.status AS INTEGER) AS status_code,
        CASE WHEN g.nbytes = '-' THEN NULL ELSE TRY_CAST(g.nbytes AS BIGINT) END AS bytes_sent,
        CASE WHEN g.ref = '-' THEN NULL ELSE g.ref END AS referer,
        CASE WHEN g.ua = '-' THEN NULL ELSE g.ua END AS user_agent,
        CASE WHEN low IN ('/robots.txt', '/sitemap.xml') THEN 'special'
             WHEN starts_with(low, '/api/') THEN 'api'
             WHEN starts_with(low, '/image/') OR starts_with(low, '/images/') OR starts_with(low, '/img/') THEN 'image'
             WHEN starts_with(low, '/static/') OR starts_with(low, '/assets/') OR starts_with(low, '/fonts/') THEN 'asset'
             WHEN regexp_matches(low, '\.(jpg|jpeg|png|gif|webp|svg|bmp|ico)$') THEN 'image'
             WHEN ends_with(low, '.js') THEN 'js'
             WHEN ends_with(low, '.css') THEN 'css'
             WHEN regexp_matches(low, '\.(woff|woff2|ttf|otf|eot)$') THEN 'font'
             ELSE 'html' END AS asset_type,
        sha256(raw_line) AS line_hash
    FROM templated
),
typed_events AS (
    SELECT source_file, line_no, event_time, event_date, src_ip, method, raw_path, path, path_template,
        query_string, protocol, status_code, bytes_sent, referer, user_agent,
        asset_type IN ('image', 'asset', 'js', 'css', 'font') AS is_asset, asset_type,
        asset_type = 'special' AS is_robots_request, line_hash
    FROM events
),
rejects AS (
    SELECT source_file, line_no, raw_line, error_code, 'ValueError' AS error_type,
        CASE error_code
            WHEN 'bad_line' THEN 'Log line does not match expected combined-log pattern.'
            WHEN 'bad_timestamp' THEN 'Unreadable time token: ' || g.tok
            WHEN 'bad_request' THEN 'Invalid request line: ' || g.req
            WHEN 'bad_target' THEN 'Invalid target: ' || r.target
            ELSE 'Invalid byte count: ' || g.nbytes END AS error_message,
        sha256(raw_line) AS line_hash
    FROM tagged WHERE error_code IS NOT NULL
),
route_tokens AS (
    SELECT source_file, line_no, raw_line, regexp_extract(raw_line, '\[([^\]]+)\]', 1) AS raw_timestamp
    FROM access_lines
),
routed_tags AS (
    SELECT source_file, line_no, raw_line, raw_timestamp,
        CAST(CASE WHEN regexp_full_match(raw_timestamp, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
             THEN try_strptime(raw_timestamp, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS DATE) AS dt
    FROM route_tokens
),
routed AS (
    SELECT source_file, line_no, raw_line, raw_timestamp, dt,
        CASE WHEN raw_timestamp = '' THEN 'timestamp_missing'
             WHEN dt IS NULL THEN 'timestamp_parse_failed' END AS error_type
    FROM routed_tags
),
ordered AS (
    SELECT *, lag(event_time) OVER w AS prev_event_time
    FROM typed_events
    WINDOW w AS (PARTITION BY src_ip, user_agent ORDER BY event_time, line_hash, source_file, line_no)
),
gapped AS (
    SELECT *, CAST(epoch(event_time) - epoch(prev_event_time) AS BIGINT) AS gap_from_prev_request_sec,
        CASE WHEN prev_event_time IS NULL OR epoch(event_time) - epoch(prev_event_time) > 1800 THEN 1 ELSE 0 END AS is_new_session
    FROM ordered
),
numbered AS (
    SELECT *, CAST(sum(is_new_session) OVER (PARTITION BY src_ip, user_agent
        ORDER BY event_time, line_hash, source_file, line_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_sequence
    FROM gapped
),
sessionized AS (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY src_ip, user_agent, session_sequence
            ORDER BY event_time, line_hash, source_file, line_no) AS INTEGER) AS event_order_in_session,
        sha256(concat_ws('||', src_ip, user_agent, CAST(session_sequence AS VARCHAR))) AS session_id,
        CAST(min(event_time) OVER s AS DATE) AS session_date,
        count(*) OVER s AS session_event_count,
        min(event_time) OVER s AS session_start_ts,
        max(event_time) OVER s AS session_end_ts,
        CAST(epoch(max(event_time) OVER s) - epoch(min(event_time) OVER s) AS BIGINT) AS session_duration_sec
    FROM numbered
    WINDOW s AS (PARTITION BY src_ip, user_agent, session_sequence)
),
feature_parts AS (
    SELECT session_id, min(session_date) AS session_date, min(src_ip) AS src_ip, min(user_agent) AS user_agent,
        min(session_start_ts) AS session_start_ts, count(*) AS n, min(session_duration_sec) AS dur,
        count(DISTINCT path) AS unique_paths, count(DISTINCT path_template) AS unique_path_templates,
        avg(CASE WHEN referer IS NULL THEN 1 ELSE 0 END) AS missing_referer_ratio,
        sum(CASE WHEN is_asset THEN 0 ELSE 1 END) AS html, sum(CASE WHEN is_asset THEN 1 ELSE 0 END) AS assets,
        avg(CASE WHEN status_code BETWEEN 400 AND 499 THEN 1 ELSE 0 END) AS status_4xx_ratio,
        avg(gap_from_prev_request_sec) AS mean_gap,
        avg(CASE WHEN is_new_session = 0 THEN gap_from_prev_request_sec END) AS mean_gap_in_session
    FROM sessionized GROUP BY session_id
),
features AS (
    SELECT session_id, session_date, src_ip, user_agent, session_start_ts, CAST(n AS BIGINT) AS request_count,
        CASE WHEN dur = 0 THEN CAST(n AS DOUBLE) ELSE CAST(n AS DOUBLE) / (CAST(dur AS DOUBLE) / 60.0::DOUBLE) END AS requests_per_minute,
        dur AS session_duration_sec, CAST(unique_paths AS BIGINT) AS unique_paths,
        CAST(unique_path_templates AS BIGINT) AS unique_path_templates,
        CAST(missing_referer_ratio AS DOUBLE) AS missing_referer_ratio,
        CASE WHEN assets = 0 THEN NULL ELSE CAST(html AS DOUBLE) / assets END AS html_to_asset_ratio,
        CAST(status_4xx_ratio AS DOUBLE) AS status_4xx_ratio,
        CAST(mean_gap AS DOUBLE) AS mean_inter_request_gap,
        CAST(mean_gap_in_session AS DOUBLE) AS mean_gap_in_session
    FROM feature_parts
),
lookup AS (
    SELECT client AS src_ip, min(trim(hostname, ' ')) AS hostname
    FROM host_lookup
    WHERE hostname IS NOT NULL AND trim(hostname, ' ') <> ''
      AND alias_list IS NOT NULL AND alias_list <> '[Errno 1] Unknown host'
    GROUP BY client
),
bot_domains AS (
    SELECT DISTINCT lower(pattern) AS p FROM bot_signatures WHERE kind = 'domain' AND pattern IS NOT NULL AND pattern <> ''
),
bot_agents AS (
    SELECT DISTINCT lower(pattern) AS p FROM bot_signatures WHERE kind = 'agent' AND pattern IS NOT NULL AND pattern <> ''
),
enriched AS (
    SELECT f.session_id, f.session_date, f.src_ip, f.user_agent, f.session_start_ts, f.request_count,
        f.requests_per_minute, f.session_duration_sec, f.unique_paths, f.unique_path_templates,
        f.missing_referer_ratio, f.html_to_asset_ratio, f.status_4xx_ratio, f.mean_inter_request_gap,
        l.hostname, l.hostname IS NOT NULL AS has_hostname,
        coalesce((SELECT bool_or(ends_with(lower(l.hostname), d.p)
                  AND (length(lower(l.hostname)) = length(d.p)
                       OR NOT regexp_full_match(substr(lower(l.hostname), length(lower(l.hostname)) - length(d.p), 1), '[\p{L}\p{N}_]')))
                  FROM bot_domains d), false) AS is_known_bot_domain,
        coalesce((SELECT bool_or(contains(lower(f.user_agent), a.p)) FROM bot_agents a), false) AS is_known_bot_ua
    FROM features f LEFT JOIN lookup l ON f.src_ip = l.src_ip
),
fired AS (
    SELECT *,
        coalesce(requests_per_minute >= 30, false) AS r1, coalesce(unique_paths >= 20, false) AS r2,
        coalesce(unique_path_templates >= 20, false) AS r3, coalesce(missing_referer_ratio >= 0.8, false) AS r4,
        coalesce(html_to_asset_ratio >= 3.0, false) AS r5, coalesce(status_4xx_ratio >= 0.3, false) AS r6,
        coalesce(mean_inter_request_gap <= 2, false) AS r7
    FROM enriched
),
scored AS (
    SELECT session_id, session_date, src_ip, user_agent, session_start_ts, request_count, requests_per_minute,
        session_duration_sec, unique_paths, unique_path_templates, missing_referer_ratio, html_to_asset_ratio,
        status_4xx_ratio, mean_inter_request_gap, hostname, has_hostname, is_known_bot_domain,
        CASE WHEN is_known_bot_domain OR is_known_bot_ua THEN 'known_bot_candidate'
             WHEN hostname IS NULL THEN 'unresolved_host' ELSE 'no_context_signal' END AS context_tag,
        CAST(r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT AS INTEGER) AS rule_score,
        CASE WHEN r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT >= 4 THEN 'high'
             WHEN r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT >= 2 THEN 'medium'
             WHEN r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT >= 1 THEN 'low'
             ELSE 'benign' END AS risk_band
    FROM fired
)
