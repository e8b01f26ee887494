-- Missing values per catalog column over all rows; NaN counts for price.
SELECT 'sample_id' AS column_name, count_if(sample_id IS NULL)::BIGINT AS nulls FROM listings
UNION ALL SELECT 'catalog_content', count_if(catalog_content IS NULL)::BIGINT FROM listings
UNION ALL SELECT 'image_link', count_if(image_link IS NULL)::BIGINT FROM listings
UNION ALL SELECT 'price', count_if(price IS NULL OR isnan(price))::BIGINT FROM listings
UNION ALL SELECT 'split', count_if(split IS NULL)::BIGINT FROM listings
