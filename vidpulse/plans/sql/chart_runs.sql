WITH obs AS (
    SELECT DISTINCT video_id,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') END AS observed
    FROM bronze_history
), marked AS (
    SELECT video_id, observed,
           CASE WHEN lag(observed) OVER w IS NULL
                  OR epoch(observed) - epoch(lag(observed) OVER w) > 3600 THEN 1 ELSE 0 END AS starts
    FROM obs
    WHERE video_id IS NOT NULL AND observed IS NOT NULL
    WINDOW w AS (PARTITION BY video_id ORDER BY observed)
), numbered AS (
    SELECT video_id, observed,
           sum(starts) OVER (PARTITION BY video_id ORDER BY observed ROWS UNBOUNDED PRECEDING) AS run_number
    FROM marked
)
SELECT video_id, CAST(run_number AS INTEGER) AS run_number,
       timezone('UTC', min(observed)) AS run_start,
       timezone('UTC', max(observed)) AS run_end,
       count(*) AS observations
FROM numbered
GROUP BY video_id, run_number
