WITH obs AS (
    SELECT video_id, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), hourly AS (
    SELECT video_id, date_trunc('hour', observed) AS hour, max(viewCount) AS v
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2
), gains AS (
    SELECT video_id, hour,
           v - lag(v) OVER w AS views_gained,
           CAST(date_diff('hour', lag(hour) OVER w, hour) AS BIGINT) AS hours_elapsed
    FROM hourly
    WINDOW w AS (PARTITION BY video_id ORDER BY hour)
)
SELECT video_id, timezone('UTC', hour) AS hour, views_gained, hours_elapsed
FROM gains
WHERE views_gained IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY views_gained DESC, hour) = 1
