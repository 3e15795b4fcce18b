WITH docs AS (
    SELECT poll_id, polled_at,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                 AND json_type(CAST(body AS JSON), '$.items') = 'ARRAY'
                THEN CAST(json_extract(CAST(body AS JSON), '$.items') AS JSON[]) END AS items
    FROM poll_responses
), listed AS (
    SELECT poll_id, polled_at, u.item AS item, CAST(u.pos AS INTEGER) AS position
    FROM docs, UNNEST(items) WITH ORDINALITY AS u(item, pos)
), kept AS (
    SELECT *,
           json_extract_string(item, '$.statistics.viewCount') AS vc,
           json_extract_string(item, '$.statistics.likeCount') AS lc
    FROM listed
    WHERE json_type(item, '$.snippet') = 'OBJECT' AND json_type(item, '$.statistics') = 'OBJECT'
)
SELECT poll_id, position,
       json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.channelTitle') AS channel,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       coalesce(try_cast(trim(vc) AS BIGINT), 0) AS viewCount,
       coalesce(try_cast(trim(lc) AS BIGINT), 0) AS likeCount,
       strftime(timezone('UTC', polled_at), '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM kept
WHERE (vc IS NULL OR (regexp_full_match(vc, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(vc) AS BIGINT) IS NOT NULL))
  AND (lc IS NULL OR (regexp_full_match(lc, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(lc) AS BIGINT) IS NOT NULL))
