-- Length, word, character-class and structure statistics.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, coalesce(catalog_content, '') AS o FROM listings),
q AS (SELECT sample_id, o, lower(o) AS t, regexp_extract_all(lower(o), '\S+') AS w FROM p)
SELECT sample_id, length(t)::INTEGER AS text_len, len(w)::INTEGER AS word_count,
       len(list_distinct(w))::INTEGER AS unique_words, length(t) / greatest(len(w), 1) AS avg_word_len,
       len(regexp_extract_all(o, '\p{Lu}')) / greatest(length(o), 1) AS capital_ratio,
       len(regexp_extract_all(t, '\p{Nd}')) / greatest(length(t), 1) AS digit_ratio,
       len(regexp_extract_all(o, 'Bullet Point'))::INTEGER AS bullet_count,
       CASE WHEN contains(t, 'product description') THEN 1 ELSE 0 END::INTEGER AS has_description
FROM q
