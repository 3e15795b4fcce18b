SELECT published_at, count(*) AS "rows", count(DISTINCT video_id) AS videos
FROM bronze_history
WHERE NOT coalesce(regexp_full_match(published_at,
          '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
          AND try_cast(published_at AS TIMESTAMPTZ) IS NOT NULL, false)
GROUP BY published_at
