WITH pts AS (
    SELECT video_id, ingested_at, max(viewCount) AS views
    FROM bronze_history
    WHERE video_id IS NOT NULL AND viewCount IS NOT NULL
      AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY 1, 2
), prev AS (
    SELECT video_id, ingested_at, views,
           lag(ingested_at) OVER w AS prev_ingested_at,
           lag(views) OVER w AS prev_views
    FROM pts
    WINDOW w AS (PARTITION BY video_id ORDER BY ingested_at)
)
SELECT video_id, ingested_at, views, prev_ingested_at, prev_views, prev_views - views AS "drop"
FROM prev
WHERE views < prev_views
