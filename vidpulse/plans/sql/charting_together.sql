WITH videos AS (
    SELECT video_id, list(DISTINCT try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S')::DATE) AS days
    FROM bronze_history
    WHERE video_id IS NOT NULL AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY video_id
    HAVING len(days) >= 5
), pairs AS (
    SELECT a.video_id AS video_a, b.video_id AS video_b, len(list_intersect(a.days, b.days)) AS shared_days,
           len(a.days) + len(b.days) - shared_days AS all_days
    FROM videos a JOIN videos b ON a.video_id < b.video_id
)
SELECT * FROM pairs WHERE shared_days * 5 >= all_days * 4
