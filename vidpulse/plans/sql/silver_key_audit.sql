SELECT video_id, count(*) AS copies, min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion
FROM silver_current
GROUP BY video_id
HAVING count(*) > 1
