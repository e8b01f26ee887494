-- Products with an attached image per split and overall.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, split FROM listings),
g AS (SELECT regexp_extract(path, '/images/([^/]+)/', 1) AS split,
             regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1) AS stem
      FROM image_files WHERE regexp_matches(lower(regexp_extract(path, '[^/]*$')), '\.(jpg|jpeg|png)$')),
ids AS (SELECT DISTINCT split, TRY_CAST(stem AS BIGINT) AS sample_id FROM g WHERE regexp_matches(stem, '^[0-9]+$')),
a AS (SELECT p.split, ids.sample_id IS NOT NULL AS has FROM p LEFT JOIN ids USING (split, sample_id))
SELECT split, count(*)::BIGINT AS products, count_if(has)::BIGINT AS with_image, 100.0 * count_if(has) / count(*) AS pct
FROM a GROUP BY split
UNION ALL
SELECT 'all', count(*)::BIGINT, count_if(has)::BIGINT, 100.0 * count_if(has) / count(*) FROM a
