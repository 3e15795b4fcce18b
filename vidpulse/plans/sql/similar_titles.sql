WITH videos AS (
    SELECT video_id, list_distinct(flatten(list(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')))) AS words
    FROM silver_current
    WHERE video_id IS NOT NULL AND title IS NOT NULL
    GROUP BY video_id
), pairs AS (
    SELECT a.video_id AS video_a, b.video_id AS video_b, len(list_intersect(a.words, b.words)) AS shared_words,
           len(a.words) + len(b.words) - shared_words AS all_words
    FROM videos a JOIN videos b ON a.video_id < b.video_id
)
SELECT * FROM pairs WHERE shared_words > 0 AND shared_words * 5 >= all_words * 4
