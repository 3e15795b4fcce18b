WITH snapshots AS (
    SELECT *, timezone('UTC', CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                   THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END) AS observed
    FROM bronze_history
), versions AS (
    SELECT video_id, valid_from, max(version) AS version, arg_max(struct_pack(title, channel), version) AS names
    FROM title_history
    GROUP BY video_id, valid_from
)
SELECT s.video_id, s.ingested_at, s.viewCount, s.likeCount, s.processing_time, v.version, v.names.title AS title, v.names.channel AS channel
FROM snapshots s ASOF LEFT JOIN versions v ON s.video_id = v.video_id AND s.observed >= v.valid_from
