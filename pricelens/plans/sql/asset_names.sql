-- Image file name and URL id of each product with a link.
SELECT sample_id, split, url_file, NULLIF(split_part(url_file, '.', 1), '') AS asset_id,
       CAST(sample_id AS VARCHAR) || '.jpg' AS canonical_name
FROM (SELECT DISTINCT ON (sample_id) sample_id, split, image_link,
             regexp_extract(image_link, '[^/]*$') AS url_file
      FROM listings WHERE image_link IS NOT NULL)
