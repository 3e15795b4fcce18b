WITH pooled AS (
    SELECT video_id, channel, viewCount, likeCount, ingested_at, 0 AS side FROM silver_current
    UNION ALL
    SELECT video_id, channel, viewCount, likeCount, ingested_at, 1 AS side FROM bronze_history
), newest AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
                 side, channel NULLS LAST) = 1
)
SELECT channel, max(viewCount) AS max_views, avg(likeCount) AS avg_likes, count(video_id) AS video_count
FROM newest
GROUP BY channel
