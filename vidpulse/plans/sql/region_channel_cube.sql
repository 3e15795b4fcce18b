WITH items AS (
    SELECT CAST(timezone('UTC', polled_at) AS DATE) AS day, region, unnest(items) AS item FROM response_batches
), listed AS (
    SELECT day, region, item.snippet.channelTitle AS channel, item.id AS id,
           CASE WHEN regexp_full_match(item.statistics.viewCount, '\s*[+-]?\d+\s*')
                THEN TRY_CAST(trim(item.statistics.viewCount, E' \t\n\r\f\v') AS BIGINT) END AS seen
    FROM items
    WHERE item.id IS NOT NULL
), videos AS (
    SELECT grouping(day) = 0 AS by_day, grouping(region) = 0 AS by_region, grouping(channel) = 0 AS by_channel,
           day, region, channel, id, count(*) AS listings, max(seen) AS seen
    FROM listed
    GROUP BY id, CUBE (day, region, channel)
)
SELECT by_day, by_region, by_channel, day, region, channel,
       CAST(sum(listings) AS BIGINT) AS listings, count(*) AS videos, CAST(sum(coalesce(seen, 0)) AS BIGINT) AS views
FROM videos
GROUP BY ALL
