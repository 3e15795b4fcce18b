WITH newest AS (
    SELECT * FROM bronze_history
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
                 title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
)
SELECT channel,
       count(*) AS videos,
       CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(likeCount), 0) AS BIGINT) AS total_likes,
       max(viewCount) AS max_views
FROM newest
GROUP BY channel
