SELECT video_id, title, channel, viewCount, likeCount, published_at
FROM silver_current
