WITH newest AS (
    SELECT * FROM bronze_history
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
                 title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
), totals AS (
    SELECT channel, CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS total_views
    FROM newest GROUP BY channel
)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel NULLS LAST) AS INTEGER) AS rank,
       channel, total_views,
       CASE WHEN sum(total_views) OVER () <> 0
            THEN total_views / CAST(sum(total_views) OVER () AS DOUBLE) END AS share
FROM totals
