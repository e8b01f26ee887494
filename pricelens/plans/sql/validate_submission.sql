-- Readiness checks per prediction run.
WITH t AS (SELECT DISTINCT sample_id FROM listings WHERE split = 'test'),
ids AS (SELECT run_id, sample_id, count(*) AS n FROM price_submissions WHERE sample_id IS NOT NULL GROUP BY ALL),
s AS (SELECT run_id, count(*) AS lines, count_if(sample_id IS NULL) AS null_ids,
             count_if(price IS NULL OR isnan(price) OR isinf(price) OR price <= 0) AS bad_prices
      FROM price_submissions GROUP BY run_id),
i AS (SELECT run_id, count(*) AS distinct_ids,
             count_if(sample_id NOT IN (SELECT sample_id FROM t)) AS extra_ids,
             count_if(n > 1) AS repeated_ids,
             count_if(sample_id IN (SELECT sample_id FROM t)) AS in_test
      FROM ids GROUP BY run_id)
SELECT s.run_id, lines::BIGINT AS lines, null_ids::BIGINT AS null_ids, coalesce(distinct_ids, 0)::BIGINT AS distinct_ids,
       ((SELECT count(*) FROM t) - coalesce(in_test, 0))::BIGINT AS missing_ids,
       coalesce(extra_ids, 0)::BIGINT AS extra_ids, coalesce(repeated_ids, 0)::BIGINT AS repeated_ids,
       bad_prices::BIGINT AS bad_prices,
       (null_ids = 0 AND (SELECT count(*) FROM t) - coalesce(in_test, 0) = 0 AND coalesce(extra_ids, 0) = 0
        AND coalesce(repeated_ids, 0) = 0 AND bad_prices = 0) AS ready
FROM s LEFT JOIN i USING (run_id)
