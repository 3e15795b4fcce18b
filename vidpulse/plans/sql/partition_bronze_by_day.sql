SELECT video_id, title, channel, published_at, viewCount, likeCount, ingested_at, processing_time,
       CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN CAST(try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') AS DATE) END AS observed_date
FROM bronze_history
