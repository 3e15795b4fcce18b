SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time
FROM bronze_history
