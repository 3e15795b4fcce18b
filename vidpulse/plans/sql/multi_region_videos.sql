WITH listed AS (
    SELECT poll_id, region, u.item.id AS video_id
    FROM response_batches, UNNEST(items) AS u(item)
    WHERE u.item.id IS NOT NULL
)
SELECT video_id, CAST(count(DISTINCT region) AS BIGINT) AS region_count,
       list_sort(list_distinct(list(region))) AS regions,
       count(DISTINCT poll_id) AS polls
FROM listed
GROUP BY video_id
HAVING count(DISTINCT region) >= 2
