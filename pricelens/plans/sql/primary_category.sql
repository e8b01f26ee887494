-- Category with the most distinct keyword hits; ties to the earlier declared; 'other' if none.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
c AS (SELECT * FROM (VALUES
   (0, 'electronics', ['phone','laptop','tablet','computer','tv','camera','headphone','speaker','watch','earphone','monitor']),
   (1, 'clothing', ['shirt','pant','dress','jean','jacket','shoe','sneaker']),
   (2, 'home', ['furniture','table','chair','sofa','bed','lamp']),
   (3, 'kitchen', ['cookware','pan','pot','knife','blender','oven']),
   (4, 'beauty', ['cosmetic','perfume','makeup','skincare','shampoo']),
   (5, 'sports', ['fitness','gym','yoga','dumbbell','cycle','ball']),
   (6, 'books', ['book','novel','textbook','guide']),
   (7, 'toys', ['toy','game','puzzle','doll'])) v(pos, name, words)),
h AS (SELECT sample_id, pos, name, len(list_filter(words, lambda x: contains(t, x))) AS hits FROM p, c),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY hits DESC, pos) AS rk FROM h)
SELECT sample_id, CASE WHEN hits > 0 THEN name ELSE 'other' END AS primary_category FROM r WHERE rk = 1
