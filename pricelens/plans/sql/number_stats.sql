-- Statistics over numbers 0 < x < 1e6 written in the text.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
n AS (SELECT sample_id, list_sort(list_filter([CAST(x AS DOUBLE) FOR x IN regexp_extract_all(t, '[0-9]+\.?[0-9]*')],
 lambda x: x > 0 AND x < 1000000)) AS xs FROM p),
s AS (SELECT sample_id, xs, len(xs) AS c, list_sum(xs) AS sm FROM n)
SELECT sample_id, c::INTEGER AS num_count,
  CASE WHEN c > 0 THEN xs[c] ELSE 0.0 END AS num_max, CASE WHEN c > 0 THEN xs[1] ELSE 0.0 END AS num_min,
  CASE WHEN c > 0 THEN sm / c ELSE 0.0 END AS num_mean,
  CASE WHEN c = 0 THEN 0.0 WHEN c % 2 = 1 THEN xs[(c + 1) // 2] ELSE (xs[c // 2] + xs[c // 2 + 1]) / 2 END AS num_median,
  CASE WHEN c > 1 THEN sqrt(list_sum([(x - sm / c) * (x - sm / c) FOR x IN xs]) / c) ELSE 0.0 END AS num_std,
  CASE WHEN c > 0 THEN sm ELSE 0.0 END AS num_sum,
  CASE WHEN c > 0 THEN xs[c] - xs[1] ELSE 0.0 END AS num_range
FROM s
