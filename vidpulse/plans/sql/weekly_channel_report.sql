WITH obs AS (
    SELECT video_id, channel, viewCount,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), per_video AS (
    SELECT CAST(date_trunc('week', observed) AS DATE) AS week_start, channel, video_id,
           count(*) AS n, max(viewCount) AS hi, min(viewCount) AS lo
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT week_start, channel, count(*) AS videos, CAST(sum(n) AS BIGINT) AS snapshots,
       max(hi) AS peak_views, CAST(sum(coalesce(hi - lo, 0)) AS BIGINT) AS views_gained
FROM per_video
GROUP BY 1, 2
