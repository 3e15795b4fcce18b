WITH bodies AS (
    SELECT * FROM poll_responses WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), items AS (
    SELECT poll_id, region, polled_at, unnest(CAST(json_extract(body, '$.items[*]') AS JSON[])) AS item FROM bodies
), listed AS (
    SELECT DISTINCT poll_id, json_extract_string(item, '$.id') AS video_id, region, polled_at
    FROM items
    WHERE json_type(item, '$.id') = 'VARCHAR'
), texts AS (
    SELECT TRY(decode(value)) AS txt FROM topic_messages
), decoded AS (
    SELECT json_extract_string(txt, '$.video_id') AS video_id, json_extract_string(txt, '$.ingested_at') AS ingested_at
    FROM texts
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), seen AS (
    SELECT DISTINCT video_id, timezone('UTC', try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S')) AS observed
    FROM decoded
    WHERE video_id IS NOT NULL AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), judged AS (
    SELECT least((SELECT max(polled_at) FROM poll_responses), (SELECT max(observed) FROM seen)) - INTERVAL 49 HOUR AS before
)
SELECT poll_id, video_id, region, polled_at
FROM listed
WHERE polled_at < (SELECT before FROM judged)
  AND NOT EXISTS (SELECT 1 FROM seen
                  WHERE seen.video_id = listed.video_id
                    AND observed BETWEEN polled_at AND polled_at + INTERVAL 1 HOUR)
