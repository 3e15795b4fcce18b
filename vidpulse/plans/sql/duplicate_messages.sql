SELECT value, count(*) AS copies,
       count(DISTINCT (kafka_partition, kafka_offset)) AS records,
       min(broker_time) AS first_broker_time
FROM topic_messages
GROUP BY value
HAVING count(*) > 1
