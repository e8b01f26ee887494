-- Tabular feature rows with brand and category codes fitted on train rows (unseen -1).
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, split, coalesce(catalog_content, '') AS o FROM listings),
r AS (SELECT sample_id, split, o, lower(o) AS t,
        CASE WHEN instr(o, 'Item Name:') > 0
             THEN regexp_extract(substr(o, instr(o, 'Item Name:') + 10), '^\s*([\p{L}\p{Nd}_''&]+)', 1) ELSE '' END AS b,
        CASE WHEN instr(o, 'Value:') > 0
             THEN TRY_CAST(NULLIF(regexp_extract(substr(o, instr(o, 'Value:') + 6), '^\s*([0-9.]+)', 1), '') AS DOUBLE) END AS q,
        CASE WHEN instr(o, 'Unit:') > 0
             THEN NULLIF(lower(trim(regexp_extract(substr(o, instr(o, 'Unit:') + 5), '^\s*([A-Za-z ]+)', 1))), '') END AS u
      FROM p),
f AS (SELECT sample_id, split, CASE WHEN b = '' THEN 'Unknown' ELSE b END AS brand,
        CASE WHEN u IN ('kg', 'liter', 'litres', 'l') THEN q * 1000 WHEN u = 'mg' THEN q * 0.001
             WHEN u = 'tb' THEN q * 1024 ELSE q END AS quantity,
        CASE WHEN instr(t, 'pack of') > 0 AND regexp_matches(substr(t, instr(t, 'pack of') + 7), '^ [0-9]+')
             THEN TRY_CAST(regexp_extract(substr(t, instr(t, 'pack of') + 7), '^ ([0-9]+)', 1) AS BIGINT) ELSE 1 END AS pack_count,
        coalesce([k FOR k IN ['milk','soap','chips','rice','phone','charger','bottle','shampoo','oil','detergent','juice',
                  'snack','cable','toothpaste','cream','perfume','earphones','camera','tea','coffee','battery','sauce',
                  'jam','marinade','gummi','bar','wine','cereal'] IF contains(t, k)][1], 'other') AS category
      FROM r),
bc AS (SELECT brand, (row_number() OVER (ORDER BY brand) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT brand FROM f WHERE split = 'train')),
cc AS (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS code
       FROM (SELECT DISTINCT category FROM f WHERE split = 'train'))
SELECT f.sample_id, coalesce(bc.code, -1) AS brand, quantity, pack_count,
       CASE WHEN pack_count <> 0 THEN quantity / pack_count END AS unit_quantity, coalesce(cc.code, -1) AS category
FROM f LEFT JOIN bc USING (brand) LEFT JOIN cc USING (category)
