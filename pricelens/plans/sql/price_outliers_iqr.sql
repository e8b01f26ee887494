-- Quartiles, 3xIQR fences and prices outside them.
WITH g AS (SELECT DISTINCT ON (sample_id) price FROM listings
           WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM g)
SELECT q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       count_if(price < q1 - 3 * (q3 - q1) OR price > q3 + 3 * (q3 - q1))::BIGINT AS outliers,
       100.0 * count_if(price < q1 - 3 * (q3 - q1) OR price > q3 + 3 * (q3 - q1)) / count(*) AS pct
FROM g, q GROUP BY q1, q3
