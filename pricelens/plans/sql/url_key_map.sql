-- One product per (split, URL id): the greatest sample_id.
WITH n AS (SELECT DISTINCT ON (sample_id) sample_id, split,
                  NULLIF(split_part(regexp_extract(image_link, '[^/]*$'), '.', 1), '') AS asset_id
           FROM listings WHERE image_link IS NOT NULL)
SELECT split, asset_id, max(sample_id) AS sample_id FROM n WHERE asset_id IS NOT NULL GROUP BY ALL
