-- Distribution of each run's predictions beside the training price.
WITH v AS (
  SELECT run_id AS source, price AS value FROM price_submissions WHERE price IS NOT NULL AND NOT isnan(price)
  UNION ALL
  SELECT 'train_target', price FROM (SELECT DISTINCT ON (sample_id) price, split FROM listings WHERE split = 'train')
  WHERE price IS NOT NULL AND NOT isnan(price))
SELECT source, count(*)::BIGINT AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       min(value) AS min, max(value) AS max, stddev_pop(value) AS std
FROM v GROUP BY source
