SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time
FROM bronze_history
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY ingested_at NULLS LAST, viewCount NULLS LAST, likeCount NULLS LAST,
             title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
