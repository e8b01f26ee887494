-- SMAPE per run against known train prices.
WITH t AS (SELECT DISTINCT ON (sample_id) sample_id, price AS a FROM listings
           WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price)),
l AS (SELECT DISTINCT run_id, sample_id, price FROM price_submissions
      WHERE price IS NOT NULL AND NOT isnan(price) AND sample_id IS NOT NULL),
pr AS (SELECT run_id, a, price AS p FROM l JOIN t USING (sample_id))
SELECT run_id, count(*)::BIGINT AS pairs,
       100 * avg(CASE WHEN (abs(a) + abs(p)) / 2 = 0 THEN 0 ELSE abs(a - p) / ((abs(a) + abs(p)) / 2) END) AS smape
FROM pr GROUP BY run_id
