WITH p AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', polled_at))) AS hour,
           region, http_status, polled_at, landed_at,
           CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
    FROM poll_responses
)
SELECT hour, region,
       count(*) AS polls,
       count(*) FILTER (WHERE http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND j IS NULL) AS unreadable,
       count(*) FILTER (WHERE http_status = 200 AND j IS NOT NULL
                          AND (coalesce(json_type(j, '$.items'), 'NULL') = 'NULL'
                               OR json_type(j, '$.items') = 'ARRAY' AND json_array_length(j, '$.items') = 0)) AS empty,
       CAST(coalesce(sum(CASE WHEN http_status = 200 AND j IS NOT NULL AND json_type(j, '$.items') = 'ARRAY'
                              THEN json_array_length(j, '$.items') ELSE 0 END), 0) AS BIGINT) AS items,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(polled_at) > 60000000) AS late_landings
FROM p
GROUP BY 1, 2
