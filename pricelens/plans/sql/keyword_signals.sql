-- Grocery substring keyword signals.
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
b AS (SELECT * FROM (VALUES ('apple', 5), ('microsoft', 5), ('bose', 5), ('samsung', 4), ('sony', 4), ('google', 4),
        ('nike', 4), ('adidas', 4), ('canon', 4), ('nikon', 4), ('lg', 3), ('dell', 3), ('hp', 3), ('lenovo', 3),
        ('asus', 3), ('philips', 3)) v(term, w)),
f AS (SELECT sample_id, t,
        (SELECT coalesce(sum(w), 0) FROM b WHERE contains(t, term))::INTEGER AS brand_score,
        (SELECT count(*) FROM b WHERE contains(t, term))::INTEGER AS brand_count,
        len(list_filter(['premium','luxury','pro','plus','ultra','max','gourmet','culinary','original'], lambda x: contains(t, x))) AS prem,
        len(list_filter(['basic','standard','lite','mini','essential'], lambda x: contains(t, x))) AS budg
      FROM p)
SELECT sample_id, brand_score, brand_count,
  (len(list_filter(['food','snack','candy','cookie','sauce','seasoning','spice','tea','coffee'], lambda x: contains(t, x))) > 0)::INTEGER AS cat_food,
  (len(list_filter(['phone','laptop','tablet','computer','tv','camera'], lambda x: contains(t, x))) > 0)::INTEGER AS cat_electronics,
  (len(list_filter(['shirt','pant','dress','jean','jacket','shoe'], lambda x: contains(t, x))) > 0)::INTEGER AS cat_clothing,
  (len(list_filter(['furniture','table','chair','sofa','bed'], lambda x: contains(t, x))) > 0)::INTEGER AS cat_home,
  (len(list_filter(['cookware','pan','pot','knife','blender'], lambda x: contains(t, x))) > 0)::INTEGER AS cat_kitchen,
  (len(list_filter(['cosmetic','perfume','makeup','skincare'], lambda x: contains(t, x))) > 0)::INTEGER AS cat_beauty,
  prem::INTEGER AS premium_count, budg::INTEGER AS budget_count, (prem - budg)::INTEGER AS quality_score,
  (contains(t, 'gluten free') OR contains(t, 'gluten-free'))::INTEGER AS gluten_free,
  contains(t, 'organic')::INTEGER AS organic,
  (contains(t, 'non-gmo') OR contains(t, 'non gmo'))::INTEGER AS non_gmo,
  contains(t, 'kosher')::INTEGER AS kosher, contains(t, 'natural')::INTEGER AS natural
FROM f
