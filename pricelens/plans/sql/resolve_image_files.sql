-- Product of each listed file: URL id, else an all-digit stem, else a known first digit run.
WITH n AS (SELECT DISTINCT ON (sample_id) sample_id, split,
                  NULLIF(split_part(regexp_extract(image_link, '[^/]*$'), '.', 1), '') AS asset_id
           FROM listings WHERE image_link IS NOT NULL),
m AS (SELECT split, asset_id, max(sample_id) AS sample_id FROM n WHERE asset_id IS NOT NULL GROUP BY ALL),
f AS (SELECT path, regexp_extract(path, '/images/([^/]+)/', 1) AS split, regexp_extract(path, '[^/]*$') AS file_name
      FROM image_files),
g AS (SELECT *, regexp_extract(file_name, '^(.*)\.[^.]*$', 1) AS stem FROM f
      WHERE regexp_matches(lower(file_name), '\.(jpg|jpeg|png)$'))
SELECT g.path, g.split, g.file_name,
       coalesce((SELECT m.sample_id FROM m WHERE m.split = g.split AND m.asset_id = g.stem),
                CASE WHEN regexp_matches(g.stem, '^[0-9]+$') THEN TRY_CAST(g.stem AS BIGINT) END,
                (SELECT any_value(m.sample_id) FROM m WHERE m.split = g.split
                   AND m.sample_id = TRY_CAST(NULLIF(regexp_extract(g.stem, '[0-9]+'), '') AS BIGINT))) AS sample_id
FROM g
