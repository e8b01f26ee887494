-- Predictions clipped to the 0.1% and 99.9% training price quantiles.
WITH g AS (SELECT DISTINCT ON (sample_id) price FROM listings
           WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT quantile_cont(price, 0.001) AS lo, quantile_cont(price, 0.999) AS hi FROM g),
l AS (SELECT DISTINCT run_id, sample_id, price FROM price_submissions
      WHERE sample_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))
SELECT run_id, sample_id, price, CASE WHEN price < lo THEN lo WHEN price > hi THEN hi ELSE price END AS clipped
FROM l, q
