WITH latest AS (
    SELECT region, poll_id, polled_at, items
    FROM response_batches
    WHERE len(items) > 0
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT region, poll_id, polled_at, CAST(u.pos AS INTEGER) AS position,
       u.item.id AS video_id, u.item.snippet.title AS title, u.item.snippet.channelTitle AS channel,
       CASE WHEN regexp_full_match(u.item.statistics.viewCount, '\s*[+-]?[0-9]+\s*')
            THEN try_cast(trim(u.item.statistics.viewCount) AS BIGINT) END AS view_count,
       CASE WHEN regexp_full_match(u.item.statistics.likeCount, '\s*[+-]?[0-9]+\s*')
            THEN try_cast(trim(u.item.statistics.likeCount) AS BIGINT) END AS like_count
FROM latest, UNNEST(items) WITH ORDINALITY AS u(item, pos)
