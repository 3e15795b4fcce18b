WITH obs AS (
    SELECT video_id, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), daily AS (
    SELECT video_id, CAST(observed AS DATE) AS day, max(viewCount) AS max_views_day
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2
)
SELECT video_id, day, max_views_day,
       max_views_day - lag(max_views_day) OVER w AS views_gained,
       CAST(day - lag(day) OVER w AS INTEGER) AS days_elapsed
FROM daily
WINDOW w AS (PARTITION BY video_id ORDER BY day)
