WITH versions AS (
    SELECT *, lag(title) OVER w AS old_title, row_number() OVER w AS n
    FROM (SELECT DISTINCT video_id, version, title, valid_from FROM title_history)
    WINDOW w AS (PARTITION BY video_id ORDER BY version)
), changes AS (
    SELECT video_id, version, valid_from AS retitled_at, old_title, title AS new_title
    FROM versions
    WHERE n > 1 AND title IS DISTINCT FROM old_title
), seen AS (
    SELECT video_id, timezone('UTC', try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S')) AS at, max(viewCount) AS views
    FROM bronze_history
    WHERE viewCount IS NOT NULL AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    GROUP BY ALL
), sides AS (
    SELECT c.video_id, c.version, s.at >= c.retitled_at AS later,
           (arg_max(s.views, s.at) - arg_min(s.views, s.at)) / nullif(epoch(max(s.at)) - epoch(min(s.at)), 0) * 3600 AS rate
    FROM changes c JOIN seen s ON s.video_id = c.video_id
     AND s.at BETWEEN c.retitled_at - INTERVAL 72 HOURS AND c.retitled_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT c.*, b.rate AS rate_before, a.rate AS rate_after
FROM changes c
LEFT JOIN sides b ON b.video_id = c.video_id AND b.version = c.version AND NOT b.later
LEFT JOIN sides a ON a.video_id = c.video_id AND a.version = c.version AND a.later
