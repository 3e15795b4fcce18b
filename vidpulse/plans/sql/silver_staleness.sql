WITH newest AS (
    SELECT video_id, ingested_at, viewCount, likeCount
    FROM bronze_history
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
                 title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
), obs AS (
    SELECT s.video_id,
           s.ingested_at AS silver_ingested_at,
           n.ingested_at AS newest_ingested_at,
           CASE WHEN regexp_full_match(s.ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(s.ingested_at, '%Y-%m-%d %H:%M:%S') END AS s_obs,
           CASE WHEN regexp_full_match(n.ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(n.ingested_at, '%Y-%m-%d %H:%M:%S') END AS n_obs,
           n.viewCount - s.viewCount AS views_behind,
           n.likeCount - s.likeCount AS likes_behind
    FROM silver_current s JOIN newest n ON s.video_id = n.video_id
)
SELECT video_id, silver_ingested_at, newest_ingested_at,
       (epoch_us(n_obs) - epoch_us(s_obs)) / 3600000000.0 AS hours_behind,
       views_behind, likes_behind
FROM obs
