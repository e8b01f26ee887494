-- Ten largest percent errors per run.
WITH t AS (SELECT DISTINCT ON (sample_id) sample_id, price AS actual FROM listings
           WHERE split = 'train' AND price IS NOT NULL AND NOT isnan(price)),
l AS (SELECT DISTINCT run_id, sample_id, price FROM price_submissions
      WHERE price IS NOT NULL AND NOT isnan(price) AND sample_id IS NOT NULL),
e AS (SELECT run_id, sample_id, actual, price AS predicted, 100 * abs(price - actual) / actual AS pct_error
      FROM l JOIN t USING (sample_id) WHERE actual <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pct_error DESC, sample_id, predicted) AS rank FROM e)
SELECT run_id, rank::INTEGER AS rank, sample_id, actual, predicted, pct_error FROM r WHERE rank <= 10
