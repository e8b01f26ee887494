-- Every submission line with its price floored at 0.01; NULL and NaN kept.
SELECT run_id, sample_id, price,
       CASE WHEN price IS NULL THEN NULL WHEN isnan(price) THEN price WHEN price < 0.01 THEN 0.01 ELSE price END AS floored
FROM price_submissions
