WITH newest AS (
    SELECT * FROM bronze_history WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
            title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) = 1
), owned AS (
    SELECT n.*, o.channel_id, CASE WHEN o.channel_id IS NULL THEN n.channel END AS unowned_name
    FROM newest n LEFT JOIN video_channels o USING (video_id)
), named AS (
    SELECT *, first_value(channel) OVER (
        PARTITION BY channel_id, unowned_name
        ORDER BY ingested_at DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
            title NULLS LAST, channel NULLS LAST, published_at NULLS LAST, processing_time NULLS LAST) AS name
    FROM owned
)
SELECT channel_id, name AS channel, count(*) AS videos, CAST(sum(viewCount) AS BIGINT) AS total_views,
    CAST(sum(likeCount) AS BIGINT) AS total_likes, max(viewCount) AS max_views
FROM named GROUP BY channel_id, unowned_name, name
