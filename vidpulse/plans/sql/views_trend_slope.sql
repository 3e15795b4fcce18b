WITH obs AS (
    SELECT video_id, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), pts AS (
    SELECT video_id, observed, CAST(max(viewCount) AS DOUBLE) AS y
    FROM obs
    WHERE video_id IS NOT NULL AND viewCount IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2
), rel AS (
    SELECT video_id, y,
           (epoch_us(observed) - min(epoch_us(observed)) OVER (PARTITION BY video_id)) / 3600000000.0 AS x
    FROM pts
)
SELECT video_id, count(*) AS points, regr_slope(y, x) AS views_per_hour, regr_intercept(y, x) AS intercept
FROM rel
GROUP BY video_id
HAVING count(*) >= 2
