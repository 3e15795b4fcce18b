WITH pooled AS (
    SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time, ingestion_time, 0 AS changed
    FROM silver_current
    UNION ALL
    SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time, ingestion_time, 1
    FROM silver_changelog
)
SELECT * EXCLUDE (changed) FROM pooled
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST, changed,
        title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST,
        ingestion_time NULLS LAST) = 1
