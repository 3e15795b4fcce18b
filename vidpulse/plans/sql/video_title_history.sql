WITH obs AS (
    SELECT DISTINCT video_id, title, channel,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), marked AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1
                  OR lag(title) OVER w IS DISTINCT FROM title
                  OR lag(channel) OVER w IS DISTINCT FROM channel THEN 1 ELSE 0 END AS new_version
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    WINDOW w AS (PARTITION BY video_id ORDER BY observed, title NULLS LAST, channel NULLS LAST)
), versioned AS (
    SELECT *, sum(new_version) OVER (PARTITION BY video_id ORDER BY observed, title NULLS LAST, channel NULLS LAST
                                     ROWS UNBOUNDED PRECEDING) AS version
    FROM marked
), starts AS (
    SELECT video_id, version, title, channel, observed AS valid_from FROM versioned WHERE new_version = 1
)
SELECT video_id, CAST(version AS INTEGER) AS version, title, channel,
       timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY video_id ORDER BY version)) AS valid_to,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) IS NULL AS is_current
FROM starts
