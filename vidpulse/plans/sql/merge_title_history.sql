WITH fresh AS (
    SELECT video_id, try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') AS seen, title, channel
    FROM bronze_history
    WHERE processing_time > TIMESTAMP '2025-06-20' AND video_id IS NOT NULL
        AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), pooled AS (
    SELECT * FROM fresh
    UNION
    SELECT video_id, valid_from, title, channel FROM title_history WHERE video_id IN (SELECT video_id FROM fresh)
), marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(title) OVER w IS DISTINCT FROM title
        OR lag(channel) OVER w IS DISTINCT FROM channel AS starts
    FROM pooled
    WINDOW w AS (PARTITION BY video_id ORDER BY seen, title NULLS LAST, channel NULLS LAST)
), versions AS (
    SELECT *, row_number() OVER w AS version, lead(seen) OVER w AS valid_to
    FROM marked WHERE starts
    WINDOW w AS (PARTITION BY video_id ORDER BY seen, title NULLS LAST, channel NULLS LAST)
)
SELECT video_id, CAST(version AS INTEGER) AS version, title, channel, seen AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
UNION ALL
SELECT video_id, version, title, channel, valid_from, valid_to, is_current
FROM title_history WHERE video_id NOT IN (SELECT video_id FROM fresh)
