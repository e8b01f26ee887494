-- Word unigrams then bigrams of each listing.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
k AS (SELECT sample_id, regexp_extract_all(t, '[\p{L}\p{Nd}_]{2,}') AS tok FROM p)
SELECT sample_id, list_concat(tok, [tok[i] || ' ' || tok[i + 1] FOR i IN range(1, len(tok))]) AS ngrams FROM k
