WITH documents AS (
    SELECT row_number() OVER () AS id, video_id, title, regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM silver_current
    WHERE video_id IS NOT NULL
), totals AS (
    SELECT count(*) AS documents, avg(len(words)) AS mean_length FROM documents
), searches AS (
    SELECT search, unnest(list_distinct(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+'))) AS word
    FROM (VALUES ('night market'), ('SÃO live'), ('東京の夜 remix'), ('guitar lesson')) AS s(search)
), hits AS (
    SELECT s.search, s.word, d.*, len(list_filter(d.words, lambda w: w = s.word)) AS f,
           count(*) OVER (PARTITION BY s.search, s.word) AS held
    FROM searches s JOIN documents d ON list_contains(d.words, s.word)
), scores AS (
    SELECT search, id, video_id, title,
           round(sum(ln(1 + (documents - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean_length)), 6) AS score
    FROM hits, totals
    GROUP BY search, id, video_id, title
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, video_id, title)::INT AS rank, video_id, title, score
FROM scores
QUALIFY rank <= 10
