WITH kept AS (
    SELECT video_id, channel,
           CASE WHEN regexp_full_match(published_at,
                     '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(published_at AS TIMESTAMPTZ) END AS published_at
    FROM bronze_history
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at NULLS LAST, viewCount NULLS LAST, likeCount NULLS LAST,
                 title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
), silver AS (
    SELECT video_id, channel, published_at FROM silver_current
    UNION ALL
    SELECT k.video_id, k.channel, k.published_at FROM kept k
    WHERE NOT EXISTS (SELECT 1 FROM silver_current s WHERE s.video_id IS NOT DISTINCT FROM k.video_id)
)
SELECT 'silver' AS table_name, count(*) AS row_count FROM silver
UNION ALL
SELECT 'channel_performance', count(*) FROM (SELECT DISTINCT channel FROM silver)
UNION ALL
SELECT 'trending_leaderboard', count(*) FROM silver
UNION ALL
SELECT 'hourly_growth', count(*)
FROM (SELECT DISTINCT date_trunc('hour', timezone('UTC', published_at)) AS hour, video_id FROM silver)
