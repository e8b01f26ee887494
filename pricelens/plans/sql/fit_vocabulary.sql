-- 100 most frequent unigrams and bigrams of train listings with 5 <= df <= 0.9 N.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings
           WHERE split = 'train'),
k AS (SELECT sample_id, regexp_extract_all(t, '[\p{L}\p{Nd}_]{2,}') AS tok FROM p),
ng AS (SELECT sample_id, list_concat(tok, [tok[i] || ' ' || tok[i + 1] FOR i IN range(1, len(tok))]) AS g FROM k),
u AS (SELECT sample_id, unnest(g) AS term FROM ng),
s AS (SELECT term, count(DISTINCT sample_id)::BIGINT AS df, count(*)::BIGINT AS total FROM u GROUP BY term),
kept AS (SELECT * FROM s WHERE df >= 5 AND df <= 0.9 * (SELECT count(*) FROM ng)
         ORDER BY total DESC, term LIMIT 100)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS index, df, total FROM kept
