WITH b AS (
    SELECT channel, video_id,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 AND try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN ingested_at END AS valid_at
    FROM bronze_history
)
SELECT channel, count(DISTINCT video_id) AS videos, count(*) AS snapshots,
       min(valid_at) AS first_seen, max(valid_at) AS last_seen
FROM b
GROUP BY channel
