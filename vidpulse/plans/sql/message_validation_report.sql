WITH t AS (
    SELECT value,
           CASE WHEN NOT utf8_valid THEN 'not_utf8'
                WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json_object'
                WHEN coalesce(json_type(j, '$.video_id'), 'NULL') <> 'VARCHAR' THEN 'missing_video_id'
                WHEN coalesce(json_type(j, '$.viewCount'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR coalesce(json_type(j, '$.likeCount'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  THEN 'bad_counter'
                ELSE 'ok' END AS reason
    FROM (
        SELECT value, txt IS NOT NULL AS utf8_valid,
               CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS j
        FROM (SELECT value, try(decode(value)) AS txt FROM topic_messages)
    )
)
SELECT reason, count(*) AS records FROM t GROUP BY reason
