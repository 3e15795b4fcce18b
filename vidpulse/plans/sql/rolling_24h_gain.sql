WITH obs AS (
    SELECT video_id, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), hourly AS (
    SELECT video_id, date_trunc('hour', observed) AS hour, max(viewCount) AS max_views_hour
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2
), based AS (
    SELECT h.video_id, h.hour, h.max_views_hour,
           (SELECT max(b.hour) FROM hourly b
             WHERE b.video_id = h.video_id AND b.hour <= h.hour - INTERVAL 24 HOUR) AS base_hour
    FROM hourly h
)
SELECT x.video_id, timezone('UTC', x.hour) AS hour, x.max_views_hour,
       timezone('UTC', x.base_hour) AS base_hour,
       x.max_views_hour - b.max_views_hour AS gain_24h
FROM based x
LEFT JOIN hourly b ON b.video_id = x.video_id AND b.hour = x.base_hour
