-- Profile of the training price over one row per product.
WITH p AS (SELECT DISTINCT ON (sample_id) * FROM listings WHERE split = 'train'),
g AS (SELECT price FROM p WHERE price IS NOT NULL AND NOT isnan(price))
SELECT (SELECT count(*) FROM p)::BIGINT AS rows, count(*)::BIGINT AS count, avg(price) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(price) END AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM g
