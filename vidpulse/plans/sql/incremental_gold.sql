WITH runs AS (
    SELECT ingestion_time AS run_time, channel, max(viewCount) AS views,
           sum(likeCount) AS likes, count(likeCount) AS liked, count(video_id) AS videos
    FROM silver_current
    GROUP BY ALL
)
SELECT run_time, channel,
       max(views) OVER so_far AS max_views,
       CAST(sum(likes) OVER so_far AS DOUBLE) / nullif(sum(liked) OVER so_far, 0) AS avg_likes,
       CAST(sum(videos) OVER so_far AS BIGINT) AS video_count
FROM runs
WINDOW so_far AS (PARTITION BY channel ORDER BY run_time)
