WITH raw AS (
    SELECT kafka_partition, kafka_offset, broker_time, value, try(decode(value)) AS txt
    FROM topic_messages
), parsed AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
                   THEN CAST(txt AS JSON) END AS j
    FROM raw
), decoded AS (
    SELECT kafka_partition, kafka_offset, broker_time, value,
           json_extract_string(j, '$.video_id') AS video_id,
           json_extract_string(j, '$.title') AS title,
           json_extract_string(j, '$.channel') AS channel,
           json_extract_string(j, '$.published_at') AS published_at,
           CASE WHEN json_type(j, '$.viewCount') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(j, '$.viewCount') AS BIGINT) END AS viewCount,
           CASE WHEN json_type(j, '$.likeCount') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(j, '$.likeCount') AS BIGINT) END AS likeCount,
           json_extract_string(j, '$.ingested_at') AS ingested_at
    FROM parsed
), obs AS (
    SELECT *, CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed FROM decoded
), hourly AS (
    SELECT video_id, date_trunc('hour', observed) AS hour, max(viewCount) AS max_views_hour
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    GROUP BY 1, 2
)
SELECT video_id, timezone('UTC', hour) AS hour, max_views_hour,
       max_views_hour - lag(max_views_hour) OVER w AS views_gained,
       CAST(date_diff('hour', lag(hour) OVER w, hour) AS BIGINT) AS hours_elapsed
FROM hourly
WINDOW w AS (PARTITION BY video_id ORDER BY hour)
