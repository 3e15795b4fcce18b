WITH listed AS (
    SELECT region, polled_at, u.item.id AS video_id, CAST(u.pos AS INTEGER) AS position
    FROM response_batches, UNNEST(items) WITH ORDINALITY AS u(item, pos)
    WHERE u.item.id IS NOT NULL
)
SELECT video_id, region, min(position) AS best_position, count(*) AS listings,
       min(polled_at) AS first_polled, max(polled_at) AS last_polled
FROM listed
GROUP BY video_id, region
