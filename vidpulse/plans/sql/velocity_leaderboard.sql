WITH obs AS (
    SELECT video_id, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), pts AS (
    SELECT video_id, observed, max(viewCount) AS views
    FROM obs
    WHERE video_id IS NOT NULL AND viewCount IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2
), t AS (SELECT max(observed) AS t FROM pts),
per_video AS (
    SELECT video_id,
           arg_max(views, observed) FILTER (WHERE observed > t - INTERVAL 24 HOUR AND observed <= t) AS views_now,
           arg_max(views, observed) FILTER (WHERE observed <= t - INTERVAL 24 HOUR) AS views_then,
           count(*) FILTER (WHERE observed > t - INTERVAL 24 HOUR AND observed <= t) AS n_now,
           count(*) FILTER (WHERE observed <= t - INTERVAL 24 HOUR) AS n_then
    FROM pts, t
    GROUP BY video_id
)
SELECT CAST(row_number() OVER (ORDER BY views_now - views_then DESC, video_id) AS INTEGER) AS rank,
       video_id, views_then, views_now, views_now - views_then AS gain
FROM per_video
WHERE n_now > 0 AND n_then > 0
ORDER BY rank
LIMIT 10
