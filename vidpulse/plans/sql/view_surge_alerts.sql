WITH obs AS (
    SELECT video_id, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), hourly AS (
    SELECT video_id, date_trunc('hour', observed) AS hour, max(viewCount) AS views
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL AND viewCount IS NOT NULL
    GROUP BY 1, 2
), rates AS (
    SELECT *, (views - lag(views) OVER w) / CAST(date_diff('hour', lag(hour) OVER w, hour) AS DOUBLE) AS rate
    FROM hourly
    WINDOW w AS (PARTITION BY video_id ORDER BY hour)
)
SELECT r.video_id, timezone('UTC', r.hour) AS hour, r.views, r.rate, median(e.rate) AS usual_rate
FROM rates r
JOIN rates e ON e.video_id = r.video_id AND e.hour < r.hour AND e.rate IS NOT NULL
WHERE r.rate > 0
GROUP BY ALL
HAVING count(*) >= 3 AND r.rate > 2 * median(e.rate)
