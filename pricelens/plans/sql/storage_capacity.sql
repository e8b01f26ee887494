-- Storage in GB over all gb/tb/mb mentions, and the first RAM size.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
s AS (SELECT sample_id, t,
        coalesce(list_sum([TRY_CAST(regexp_extract(m, '^([0-9]+)', 1) AS DOUBLE)
             * CASE WHEN m LIKE '%tb' THEN 1000.0 WHEN m LIKE '%mb' THEN 0.001 ELSE 1.0 END
           FOR m IN regexp_extract_all(t, '[0-9]+\s*(?:gb|tb|mb)')]), 0.0) AS gb
      FROM p)
SELECT sample_id, gb AS storage_gb, ln(1 + gb) AS storage_log, CASE WHEN gb > 0 THEN 1 ELSE 0 END::INTEGER AS has_storage,
       coalesce(TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+)\s*gb\s*ram', 1), '') AS BIGINT), 0) AS ram_gb
FROM s
