SELECT CAST(row_number() OVER (ORDER BY viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
                                        video_id, ingested_at NULLS LAST) AS INTEGER) AS rank,
       video_id, title, channel, viewCount, likeCount, published_at
FROM silver_current
WHERE video_id IS NOT NULL
ORDER BY rank
LIMIT 10
