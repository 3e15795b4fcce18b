WITH erased AS (SELECT DISTINCT video_id FROM video_channels WHERE channel_id = 'UCMKDj8U9BPZ6PUQKyYdCO'),
stored AS (
    SELECT 'bronze_history' AS table_name, video_id FROM bronze_history
    UNION ALL SELECT 'silver_current', video_id FROM silver_current
    UNION ALL SELECT 'silver_changelog', video_id FROM silver_changelog
    UNION ALL SELECT 'title_history', video_id FROM title_history
)
SELECT table_name, count(e.video_id) AS rows_erased, count(*) - count(e.video_id) AS rows_left
FROM stored s LEFT JOIN erased e ON s.video_id = e.video_id GROUP BY table_name
