WITH obs AS (
    SELECT video_id,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
)
SELECT video_id,
       timezone('UTC', min(observed)) AS first_seen,
       timezone('UTC', max(observed)) AS last_seen,
       count(*) AS snapshots,
       count(DISTINCT date_trunc('hour', observed)) AS observed_hours,
       count(DISTINCT CAST(observed AS DATE)) AS observed_days
FROM obs
WHERE video_id IS NOT NULL AND observed IS NOT NULL
GROUP BY video_id
