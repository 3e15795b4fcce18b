WITH b AS (
    SELECT *,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN timezone('UTC', try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S')) END AS observed,
           CASE WHEN regexp_full_match(published_at,
                     '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(published_at AS TIMESTAMPTZ) END AS published
    FROM bronze_history
), c AS (
    SELECT
        count(*) FILTER (WHERE video_id IS NULL) AS null_video_id,
        count(*) FILTER (WHERE video_id IS NULL AND title IS NULL AND channel IS NULL AND published_at IS NULL
                         AND viewCount IS NULL AND likeCount IS NULL AND ingested_at IS NULL) AS all_fields_null,
        count(*) FILTER (WHERE published IS NULL) AS bad_published_at,
        count(*) FILTER (WHERE observed IS NULL) AS bad_ingested_at,
        count(*) FILTER (WHERE viewCount IS NULL) AS null_view_count,
        count(*) FILTER (WHERE likeCount IS NULL) AS null_like_count,
        count(*) FILTER (WHERE viewCount < 0 OR likeCount < 0) AS negative_counter,
        count(*) FILTER (WHERE likeCount > viewCount) AS likes_exceed_views,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_history)) AS repeated_rows,
        count(*) FILTER (WHERE epoch_us(processing_time) - epoch_us(observed) > 3600000000) AS late_rows
    FROM b
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows
FROM c UNPIVOT (failing_rows FOR check_name IN (
    null_video_id, all_fields_null, bad_published_at, bad_ingested_at, null_view_count,
    null_like_count, negative_counter, likes_exceed_views, repeated_rows, late_rows))
