-- Each product's stored image: jpg, jpeg, png, then smallest path.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, split FROM listings),
f AS (SELECT path, regexp_extract(path, '/images/([^/]+)/', 1) AS split, regexp_extract(path, '[^/]*$') AS name
      FROM image_files),
g AS (SELECT path, split, regexp_extract(name, '^(.*)\.[^.]*$', 1) AS stem,
             lower(regexp_extract(name, '\.([^.]*)$', 1)) AS ext
      FROM f WHERE regexp_matches(lower(name), '\.(jpg|jpeg|png)$')),
c AS (SELECT split, TRY_CAST(stem AS BIGINT) AS sample_id, path,
             CASE ext WHEN 'jpg' THEN 0 WHEN 'jpeg' THEN 1 ELSE 2 END AS r
      FROM g WHERE regexp_matches(stem, '^[0-9]+$')),
b AS (SELECT split, sample_id, arg_min(path, (r, path)) AS img_path FROM c GROUP BY ALL)
SELECT p.sample_id, p.split, b.img_path FROM p LEFT JOIN b USING (split, sample_id)
