-- rule_threshold_sweep: reference query in DuckDB's dialect over the log chain.
SELECT rule, factor, threshold, sessions_flagged, share_flagged FROM (
SELECT 0 AS o, 0.5 AS fo, 'high_requests_per_minute' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(15.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE requests_per_minute >= 15.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE requests_per_minute >= 15.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 0 AS o, 0.75 AS fo, 'high_requests_per_minute' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(22.5 AS DOUBLE) AS threshold, count(*) FILTER (WHERE requests_per_minute >= 22.5) AS sessions_flagged, CAST(count(*) FILTER (WHERE requests_per_minute >= 22.5) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 0 AS o, 1.0 AS fo, 'high_requests_per_minute' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(30.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE requests_per_minute >= 30.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE requests_per_minute >= 30.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 0 AS o, 1.25 AS fo, 'high_requests_per_minute' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(37.5 AS DOUBLE) AS threshold, count(*) FILTER (WHERE requests_per_minute >= 37.5) AS sessions_flagged, CAST(count(*) FILTER (WHERE requests_per_minute >= 37.5) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 0 AS o, 1.5 AS fo, 'high_requests_per_minute' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(45.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE requests_per_minute >= 45.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE requests_per_minute >= 45.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 1 AS o, 0.5 AS fo, 'high_unique_paths' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(10.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_paths >= 10.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_paths >= 10.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 1 AS o, 0.75 AS fo, 'high_unique_paths' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(15.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_paths >= 15.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_paths >= 15.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 1 AS o, 1.0 AS fo, 'high_unique_paths' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(20.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_paths >= 20.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_paths >= 20.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 1 AS o, 1.25 AS fo, 'high_unique_paths' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(25.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_paths >= 25.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_paths >= 25.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 1 AS o, 1.5 AS fo, 'high_unique_paths' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(30.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_paths >= 30.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_paths >= 30.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 2 AS o, 0.5 AS fo, 'high_unique_path_templates' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(10.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_path_templates >= 10.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_path_templates >= 10.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 2 AS o, 0.75 AS fo, 'high_unique_path_templates' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(15.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_path_templates >= 15.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_path_templates >= 15.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 2 AS o, 1.0 AS fo, 'high_unique_path_templates' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(20.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_path_templates >= 20.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_path_templates >= 20.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 2 AS o, 1.25 AS fo, 'high_unique_path_templates' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(25.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_path_templates >= 25.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_path_templates >= 25.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 2 AS o, 1.5 AS fo, 'high_unique_path_templates' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(30.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE unique_path_templates >= 30.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE unique_path_templates >= 30.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 3 AS o, 0.5 AS fo, 'high_missing_referer_ratio' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(0.4 AS DOUBLE) AS threshold, count(*) FILTER (WHERE missing_referer_ratio >= 0.4) AS sessions_flagged, CAST(count(*) FILTER (WHERE missing_referer_ratio >= 0.4) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 3 AS o, 0.75 AS fo, 'high_missing_referer_ratio' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(0.6000000000000001 AS DOUBLE) AS threshold, count(*) FILTER (WHERE missing_referer_ratio >= 0.6000000000000001) AS sessions_flagged, CAST(count(*) FILTER (WHERE missing_referer_ratio >= 0.6000000000000001) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 3 AS o, 1.0 AS fo, 'high_missing_referer_ratio' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(0.8 AS DOUBLE) AS threshold, count(*) FILTER (WHERE missing_referer_ratio >= 0.8) AS sessions_flagged, CAST(count(*) FILTER (WHERE missing_referer_ratio >= 0.8) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 3 AS o, 1.25 AS fo, 'high_missing_referer_ratio' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(1.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE missing_referer_ratio >= 1.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE missing_referer_ratio >= 1.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 3 AS o, 1.5 AS fo, 'high_missing_referer_ratio' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(1.2000000000000002 AS DOUBLE) AS threshold, count(*) FILTER (WHERE missing_referer_ratio >= 1.2000000000000002) AS sessions_flagged, CAST(count(*) FILTER (WHERE missing_referer_ratio >= 1.2000000000000002) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 4 AS o, 0.5 AS fo, 'high_html_to_asset_ratio' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(1.5 AS DOUBLE) AS threshold, count(*) FILTER (WHERE html_to_asset_ratio >= 1.5) AS sessions_flagged, CAST(count(*) FILTER (WHERE html_to_asset_ratio >= 1.5) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 4 AS o, 0.75 AS fo, 'high_html_to_asset_ratio' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(2.25 AS DOUBLE) AS threshold, count(*) FILTER (WHERE html_to_asset_ratio >= 2.25) AS sessions_flagged, CAST(count(*) FILTER (WHERE html_to_asset_ratio >= 2.25) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 4 AS o, 1.0 AS fo, 'high_html_to_asset_ratio' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(3.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE html_to_asset_ratio >= 3.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE html_to_asset_ratio >= 3.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 4 AS o, 1.25 AS fo, 'high_html_to_asset_ratio' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(3.75 AS DOUBLE) AS threshold, count(*) FILTER (WHERE html_to_asset_ratio >= 3.75) AS sessions_flagged, CAST(count(*) FILTER (WHERE html_to_asset_ratio >= 3.75) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 4 AS o, 1.5 AS fo, 'high_html_to_asset_ratio' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(4.5 AS DOUBLE) AS threshold, count(*) FILTER (WHERE html_to_asset_ratio >= 4.5) AS sessions_flagged, CAST(count(*) FILTER (WHERE html_to_asset_ratio >= 4.5) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 5 AS o, 0.5 AS fo, 'high_4xx_ratio' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(0.15 AS DOUBLE) AS threshold, count(*) FILTER (WHERE status_4xx_ratio >= 0.15) AS sessions_flagged, CAST(count(*) FILTER (WHERE status_4xx_ratio >= 0.15) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 5 AS o, 0.75 AS fo, 'high_4xx_ratio' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(0.22499999999999998 AS DOUBLE) AS threshold, count(*) FILTER (WHERE status_4xx_ratio >= 0.22499999999999998) AS sessions_flagged, CAST(count(*) FILTER (WHERE status_4xx_ratio >= 0.22499999999999998) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 5 AS o, 1.0 AS fo, 'high_4xx_ratio' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(0.3 AS DOUBLE) AS threshold, count(*) FILTER (WHERE status_4xx_ratio >= 0.3) AS sessions_flagged, CAST(count(*) FILTER (WHERE status_4xx_ratio >= 0.3) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 5 AS o, 1.25 AS fo, 'high_4xx_ratio' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(0.375 AS DOUBLE) AS threshold, count(*) FILTER (WHERE status_4xx_ratio >= 0.375) AS sessions_flagged, CAST(count(*) FILTER (WHERE status_4xx_ratio >= 0.375) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 5 AS o, 1.5 AS fo, 'high_4xx_ratio' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(0.44999999999999996 AS DOUBLE) AS threshold, count(*) FILTER (WHERE status_4xx_ratio >= 0.44999999999999996) AS sessions_flagged, CAST(count(*) FILTER (WHERE status_4xx_ratio >= 0.44999999999999996) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 6 AS o, 0.5 AS fo, 'low_mean_inter_request_gap' AS rule, CAST(0.5 AS DOUBLE) AS factor, CAST(1.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE mean_inter_request_gap <= 1.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE mean_inter_request_gap <= 1.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 6 AS o, 0.75 AS fo, 'low_mean_inter_request_gap' AS rule, CAST(0.75 AS DOUBLE) AS factor, CAST(1.5 AS DOUBLE) AS threshold, count(*) FILTER (WHERE mean_inter_request_gap <= 1.5) AS sessions_flagged, CAST(count(*) FILTER (WHERE mean_inter_request_gap <= 1.5) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 6 AS o, 1.0 AS fo, 'low_mean_inter_request_gap' AS rule, CAST(1.0 AS DOUBLE) AS factor, CAST(2.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE mean_inter_request_gap <= 2.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE mean_inter_request_gap <= 2.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 6 AS o, 1.25 AS fo, 'low_mean_inter_request_gap' AS rule, CAST(1.25 AS DOUBLE) AS factor, CAST(2.5 AS DOUBLE) AS threshold, count(*) FILTER (WHERE mean_inter_request_gap <= 2.5) AS sessions_flagged, CAST(count(*) FILTER (WHERE mean_inter_request_gap <= 2.5) AS DOUBLE) / count(*) AS share_flagged FROM scored
UNION ALL
SELECT 6 AS o, 1.5 AS fo, 'low_mean_inter_request_gap' AS rule, CAST(1.5 AS DOUBLE) AS factor, CAST(3.0 AS DOUBLE) AS threshold, count(*) FILTER (WHERE mean_inter_request_gap <= 3.0) AS sessions_flagged, CAST(count(*) FILTER (WHERE mean_inter_request_gap <= 3.0) AS DOUBLE) / count(*) AS share_flagged FROM scored
) ORDER BY o, fo
