WITH obs AS (
    SELECT video_id,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN timezone('UTC', try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S')) END AS observed,
           CASE WHEN regexp_full_match(published_at,
                     '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(published_at AS TIMESTAMPTZ) END AS published
    FROM bronze_history
), per_video AS (
    SELECT video_id, min(published) AS published, min(observed) AS first_seen
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY video_id
)
SELECT video_id, published, first_seen,
       (epoch_us(first_seen) - epoch_us(published)) / 3600000000.0 AS hours_to_chart
FROM per_video
