-- Links shared by two or more products.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, split, image_link FROM listings)
SELECT image_link, count(*)::BIGINT AS products, count_if(split = 'train')::BIGINT AS train,
       count_if(split = 'test')::BIGINT AS test, count(*) / (SELECT count(*) FROM p) AS share
FROM p WHERE image_link IS NOT NULL AND image_link <> '' GROUP BY image_link HAVING count(*) >= 2
