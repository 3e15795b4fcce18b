WITH obs AS (
    SELECT video_id, channel, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), peaks AS (
    SELECT CAST(observed AS DATE) AS day, channel, video_id, max(viewCount) AS peak
    FROM obs
    WHERE video_id IS NOT NULL AND channel IS NOT NULL AND viewCount IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2, 3
), daily AS (
    SELECT day, channel, CAST(sum(peak) AS BIGINT) AS views FROM peaks GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, channel) AS INTEGER) AS rank,
       channel, views
FROM daily
QUALIFY rank <= 3
