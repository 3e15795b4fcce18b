SELECT CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS hour_of_day,
       count(DISTINCT video_id) AS videos,
       CAST(median(viewCount) AS DOUBLE) AS median_views
FROM silver_current
WHERE video_id IS NOT NULL AND published_at IS NOT NULL
GROUP BY 1
