-- Lenient value, unit string and unit class (grocery rules).
WITH p AS (SELECT DISTINCT ON (sample_id) sample_id, lower(coalesce(catalog_content, '')) AS t FROM listings),
v AS (SELECT sample_id,
             coalesce(TRY_CAST(NULLIF(regexp_extract(t, 'value:\s*([0-9]+\.?[0-9]*)', 1), '') AS DOUBLE), 0.0) AS value,
             CASE WHEN instr(t, 'unit:') > 0
                  THEN regexp_replace(regexp_extract(substr(t, instr(t, 'unit:') + 5), '^\s*([^\n]*)', 1), '^\s+|\s+$', '', 'g')
                  ELSE 'unknown' END AS unit
      FROM p)
SELECT sample_id, value, unit,
       CASE WHEN regexp_matches(unit, 'ounce|oz|pound|lb|gram|g|kg') THEN 'weight'
            WHEN regexp_matches(unit, 'fl oz|fluid|liter|l|ml|gallon') THEN 'volume'
            WHEN regexp_matches(unit, 'count|ct|piece|pc') THEN 'count' ELSE 'other' END AS unit_type
FROM v
