-- Out-of-fold SMAPE per fold and pooled for run oof_0312_b.
WITH t AS (SELECT DISTINCT ON (sample_id) sample_id, price AS a FROM listings
           WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price)),
l AS (SELECT DISTINCT run_id, sample_id, price FROM price_submissions
      WHERE run_id = 'oof_0312_b' AND price IS NOT NULL AND NOT isnan(price) AND sample_id IS NOT NULL),
pr AS (SELECT sample_id, a, price AS p, ('0x' || substr(md5('42:' || sample_id), 1, 8))::BIGINT % 5 AS fold,
              CASE WHEN (abs(a) + abs(price)) / 2 = 0 THEN 0 ELSE abs(a - price) / ((abs(a) + abs(price)) / 2) END AS e
       FROM l JOIN t USING (sample_id)),
f AS (SELECT fold::VARCHAR AS scope, count(*)::BIGINT AS pairs, 100 * avg(e) AS smape FROM pr GROUP BY fold)
SELECT scope, pairs, smape, NULL::DOUBLE AS fold_std FROM f
UNION ALL
SELECT 'all', count(*)::BIGINT, 100 * avg(e), (SELECT stddev_samp(smape) FROM f) FROM pr HAVING count(*) > 0
