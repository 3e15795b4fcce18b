SELECT timezone('UTC', date_trunc('hour', timezone('UTC', published_at))) AS hour,
       video_id,
       max(viewCount) AS max_views_hour
FROM silver_current
GROUP BY 1, 2
