-- Items per pack under the grocery preset's nine patterns, each at its leftmost match, accepted in 1..100.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
c AS (SELECT sample_id, [
   TRY_CAST(NULLIF(regexp_extract(t, 'ipq[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, 'pack[:\s]*of[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '\(pack\s+of\s+([0-9]+)\)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)[:\s]*pack', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, 'quantity[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, 'set[:\s]*of[:\s]*([0-9]+)', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)[:\s]*piece', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)\s*per\s*case', 1), '') AS BIGINT),
   TRY_CAST(NULLIF(regexp_extract(t, '-\s*([0-9]+)\s*per\s*case', 1), '') AS BIGINT)] AS xs FROM p)
SELECT sample_id, coalesce(list_filter(xs, lambda x: x BETWEEN 1 AND 100)[1], 1)::BIGINT AS pack_count FROM c
