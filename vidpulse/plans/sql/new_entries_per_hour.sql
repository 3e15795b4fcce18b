WITH obs AS (
    SELECT video_id,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), firsts AS (
    SELECT video_id, min(observed) AS entered
    FROM obs WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY video_id
)
SELECT timezone('UTC', date_trunc('hour', entered)) AS hour, count(*) AS new_videos
FROM firsts
GROUP BY 1
