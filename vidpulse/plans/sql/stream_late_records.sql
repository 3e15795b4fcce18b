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
    SELECT *, timezone('UTC', CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END) AS observed FROM decoded
), marked AS (
    SELECT *, max(observed) OVER (
        ORDER BY broker_time, kafka_partition, kafka_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS high_water
    FROM obs
    WHERE observed IS NOT NULL
)
SELECT kafka_partition, kafka_offset, video_id, ingested_at, high_water,
       CAST(floor((epoch_us(high_water) - epoch_us(observed)) / 1000000) AS BIGINT) AS lag_seconds
FROM marked
WHERE epoch_us(high_water) - epoch_us(observed) > 3600000000
