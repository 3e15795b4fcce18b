SELECT channel,
       max(viewCount) AS max_views,
       avg(likeCount) AS avg_likes,
       count(video_id) AS video_count
FROM silver_current
GROUP BY channel
