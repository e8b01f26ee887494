-- Each training price clipped to the 3xIQR fences.
WITH g AS (SELECT DISTINCT ON (sample_id) sample_id, price FROM listings
           WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM g)
SELECT sample_id, price,
       CASE WHEN price < q1 - 3 * (q3 - q1) THEN q1 - 3 * (q3 - q1)
            WHEN price > q3 + 3 * (q3 - q1) THEN q3 + 3 * (q3 - q1) ELSE price END AS clipped
FROM g, q
