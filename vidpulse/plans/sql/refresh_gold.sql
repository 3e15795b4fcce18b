SELECT 'channel_performance' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT channel FROM silver_current)
UNION ALL
SELECT 'trending_leaderboard', count(*) FROM silver_current
UNION ALL
SELECT 'hourly_growth', count(*)
FROM (SELECT DISTINCT date_trunc('hour', timezone('UTC', published_at)) AS hour, video_id FROM silver_current)
