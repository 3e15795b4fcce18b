WITH listed AS (
    SELECT poll_id, region, polled_at, u.item AS item, CAST(u.pos AS INTEGER) AS position
    FROM response_batches, UNNEST(items) WITH ORDINALITY AS u(item, pos)
)
SELECT poll_id, position, region, polled_at AS observed_at,
       item.id AS video_id, item.snippet.title AS title, item.snippet.channelTitle AS channel,
       item.snippet.publishedAt AS published_at,
       coalesce(try_cast(trim(item.statistics.viewCount) AS BIGINT), 0) AS viewCount,
       coalesce(try_cast(trim(item.statistics.likeCount) AS BIGINT), 0) AS likeCount
FROM listed
WHERE item.snippet IS NOT NULL AND item.statistics IS NOT NULL
  AND (item.statistics.viewCount IS NULL
       OR (regexp_full_match(item.statistics.viewCount, '\s*[+-]?[0-9]+\s*')
           AND try_cast(trim(item.statistics.viewCount) AS BIGINT) IS NOT NULL))
  AND (item.statistics.likeCount IS NULL
       OR (regexp_full_match(item.statistics.likeCount, '\s*[+-]?[0-9]+\s*')
           AND try_cast(trim(item.statistics.likeCount) AS BIGINT) IS NOT NULL))
