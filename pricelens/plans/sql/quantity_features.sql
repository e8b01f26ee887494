-- Quantity transforms from the lenient value and grocery pack count.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
c AS (SELECT sample_id,
   coalesce(TRY_CAST(NULLIF(regexp_extract(t, 'value:\s*([0-9]+\.?[0-9]*)', 1), '') AS DOUBLE), 0.0) AS v,
   coalesce(list_filter([
   TRY_CAST(NULLIF(regexp_extract(t, 'ipq[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, 'pack[:\s]*of[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '\(pack\s+of\s+([0-9]+)\)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)[:\s]*pack', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, 'quantity[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, 'set[:\s]*of[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)[:\s]*piece', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)\s*per\s*case', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '-\s*([0-9]+)\s*per\s*case', 1), '') AS BIGINT)], lambda x: x BETWEEN 1 AND 100)[1], 1) AS n
   FROM p)
SELECT sample_id, ln(1 + v) AS value_log, sqrt(v) AS value_sqrt, v * v AS value_sq, ln(1 + n) AS pack_count_log,
       CASE WHEN n > 1 THEN 1 ELSE 0 END::INTEGER AS is_multipack, v / greatest(n, 1) AS unit_quantity,
       ln(1 + v / greatest(n, 1)) AS unit_quantity_log, v * n AS total_volume, ln(1 + v * n) AS total_volume_log
FROM c
