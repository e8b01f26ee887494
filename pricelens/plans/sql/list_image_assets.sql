-- Listed image files with names, stems and numeric ids.
WITH f AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name FROM image_files),
g AS (SELECT *, regexp_extract(file_name, '^(.*)\.[^.]*$', 1) AS stem FROM f
      WHERE regexp_matches(lower(file_name), '\.(jpg|jpeg|png)$'))
SELECT path, regexp_extract(path, '/images/([^/]+)/', 1) AS split, file_name, stem,
       CASE WHEN regexp_matches(stem, '^[0-9]+$') THEN TRY_CAST(stem AS BIGINT) END AS stem_id,
       lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS ext, length
FROM g
