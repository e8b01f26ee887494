-- Sublinear, smoothed, L2-normalized TF-IDF over the fitted 100-term vocabulary.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, split, lower(coalesce(catalog_content, '')) AS t FROM listings),
k AS (SELECT sample_id, split, regexp_extract_all(t, '[\p{L}\p{Nd}_]{2,}') AS tok FROM p),
ng AS (SELECT sample_id, split, list_concat(tok, [tok[i] || ' ' || tok[i + 1] FOR i IN range(1, len(tok))]) AS g FROM k),
u AS (SELECT sample_id, split, unnest(g) AS term FROM ng),
n AS (SELECT count(*) AS n FROM ng WHERE split = 'train'),
s AS (SELECT term, count(DISTINCT sample_id) AS df, count(*) AS total FROM u WHERE split = 'train' GROUP BY term),
v AS (SELECT term, df FROM s WHERE df >= 5 AND df <= 0.9 * (SELECT n FROM n) ORDER BY total DESC, term LIMIT 100),
tf AS (SELECT sample_id, term, count(*) AS tf FROM u JOIN v USING (term) GROUP BY ALL),
r AS (SELECT sample_id, term, (1 + ln(tf)) * (ln((1 + (SELECT n FROM n)) / (1 + df)) + 1) AS raw
      FROM tf JOIN v USING (term))
SELECT sample_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY sample_id)) AS weight FROM r
