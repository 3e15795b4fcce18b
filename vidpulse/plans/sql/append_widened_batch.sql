SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time,
       CAST(NULL AS BIGINT) AS commentCount, CAST(NULL AS VARCHAR) AS region
FROM bronze_history
UNION ALL
SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time,
       commentCount, region
FROM bronze_widened
