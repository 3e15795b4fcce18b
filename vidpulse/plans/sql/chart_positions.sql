WITH views AS (
    SELECT ingested_at, video_id, max(viewCount) AS views
    FROM bronze_history
    WHERE video_id IS NOT NULL
      AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY 1, 2
)
SELECT ingested_at, video_id, views,
       CAST(row_number() OVER (PARTITION BY ingested_at ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS position
FROM views
