WITH newest AS (
    SELECT * FROM bronze_history
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
                 title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
)
SELECT video_id, channel, viewCount, likeCount,
       CASE WHEN viewCount <> 0 THEN CAST(likeCount AS DOUBLE) / viewCount END AS like_rate
FROM newest
