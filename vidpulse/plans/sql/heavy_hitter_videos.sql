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
)
SELECT video_id, share_estimate
FROM (
    SELECT video_id, count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_estimate
    FROM decoded
    WHERE video_id IS NOT NULL
    GROUP BY video_id
)
WHERE share_estimate >= 0.0075
