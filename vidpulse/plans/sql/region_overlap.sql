WITH listed AS (
    SELECT DISTINCT region, u.item.id AS video_id
    FROM response_batches, UNNEST(items) AS u(item)
    WHERE u.item.id IS NOT NULL
), sizes AS (SELECT region, count(*) AS n FROM listed GROUP BY region),
shared AS (
    SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_videos
    FROM listed a JOIN listed b ON a.video_id = b.video_id AND a.region < b.region
    GROUP BY 1, 2
)
SELECT s.region_a, s.region_b, s.shared_videos,
       CAST(sa.n + sb.n - s.shared_videos AS BIGINT) AS union_videos,
       s.shared_videos / CAST(sa.n + sb.n - s.shared_videos AS DOUBLE) AS jaccard
FROM shared s JOIN sizes sa ON sa.region = s.region_a JOIN sizes sb ON sb.region = s.region_b
