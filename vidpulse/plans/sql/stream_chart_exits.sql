WITH texts AS (
    SELECT TRY(decode(value)) AS txt FROM topic_messages
), decoded AS (
    SELECT json_extract_string(txt, '$.video_id') AS video_id, json_extract_string(txt, '$.ingested_at') AS ingested_at
    FROM texts
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), observed AS (
    SELECT DISTINCT video_id, try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') AS seen
    FROM decoded
    WHERE video_id IS NOT NULL AND regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), marked AS (
    SELECT *, CASE WHEN epoch(seen) - epoch(lag(seen) OVER w) <= 3600 THEN 0 ELSE 1 END AS starts
    FROM observed
    WHERE seen IS NOT NULL
    WINDOW w AS (PARTITION BY video_id ORDER BY seen)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY video_id ORDER BY seen) AS stay FROM marked
)
SELECT video_id, timezone('UTC', min(seen)) AS entered_at, timezone('UTC', max(seen)) AS left_at, count(*) AS observations
FROM numbered
GROUP BY video_id, stay
HAVING epoch(max(seen)) + 25 * 3600 < (SELECT epoch(max(seen)) FROM numbered)
