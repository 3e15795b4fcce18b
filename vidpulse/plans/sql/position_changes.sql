WITH views AS (
    SELECT ingested_at, video_id, max(viewCount) AS views
    FROM bronze_history
    WHERE video_id IS NOT NULL
      AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    GROUP BY 1, 2
), positions AS (
    SELECT ingested_at, video_id,
           CAST(row_number() OVER (PARTITION BY ingested_at ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS position
    FROM views
), prev AS (
    SELECT video_id, ingested_at, position,
           lag(ingested_at) OVER w AS prev_ingested_at,
           lag(position) OVER w AS prev_position
    FROM positions
    WINDOW w AS (PARTITION BY video_id ORDER BY ingested_at)
)
SELECT video_id, ingested_at, prev_ingested_at, prev_position, position,
       CAST(prev_position - position AS INTEGER) AS moved
FROM prev
WHERE prev_ingested_at IS NOT NULL
