-- Products with a link but no stored file named by their id in their split folder.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, split, image_link FROM listings),
s AS (SELECT regexp_extract(path, '/images/([^/]+)/', 1) AS split,
             regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1) AS stem
      FROM image_files WHERE regexp_matches(lower(regexp_extract(path, '[^/]*$')), '\.(jpg|jpeg|png)$')),
ids AS (SELECT split, TRY_CAST(stem AS BIGINT) AS sample_id FROM s WHERE regexp_matches(stem, '^[0-9]+$'))
SELECT sample_id, split, image_link FROM p
WHERE image_link IS NOT NULL AND trim(image_link, E' \t\n\r\x0B\x0C') <> ''
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.split = p.split AND ids.sample_id = p.sample_id)
