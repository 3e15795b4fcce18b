WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), old AS (
    SELECT *, date_trunc('hour', observed) AS hour FROM timed WHERE observed < TIMESTAMP '2025-06-23'
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY video_id, hour ORDER BY observed, viewCount NULLS LAST, likeCount NULLS LAST,
            title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) AS is_first,
        row_number() OVER (PARTITION BY video_id, hour ORDER BY observed DESC, viewCount DESC NULLS LAST,
            likeCount DESC NULLS LAST, title NULLS LAST, channel NULLS LAST, published_at NULLS LAST,
            processing_time NULLS LAST) AS is_newest,
        row_number() OVER (PARTITION BY video_id, hour ORDER BY viewCount DESC NULLS LAST, observed,
            likeCount DESC NULLS LAST, title NULLS LAST, channel NULLS LAST, published_at NULLS LAST,
            processing_time NULLS LAST) AS is_peak
    FROM old
)
SELECT DISTINCT * EXCLUDE (observed, hour, is_first, is_newest, is_peak)
FROM ranked WHERE is_first = 1 OR is_newest = 1 OR is_peak = 1
UNION ALL
SELECT * EXCLUDE (observed) FROM timed WHERE observed IS NULL OR observed >= TIMESTAMP '2025-06-23'
