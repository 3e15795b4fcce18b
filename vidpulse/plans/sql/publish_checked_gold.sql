WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS copies FROM silver_current
), failed AS (
    SELECT 'missing_video_id' AS check_name, count(*) FILTER (video_id IS NULL) AS failed_rows, count(*) AS n FROM counted
    UNION ALL SELECT 'repeated_video_id', count(*) FILTER (video_id IS NOT NULL AND copies > 1), count(*) FROM counted
    UNION ALL SELECT 'missing_channel', count(*) FILTER (channel IS NULL), count(*) FROM counted
    UNION ALL SELECT 'missing_views', count(*) FILTER (viewCount IS NULL), count(*) FROM counted
)
SELECT check_name, failed_rows, failed_rows * 100 <= n AS passed FROM failed
