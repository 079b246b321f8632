WITH listed AS (
    SELECT DISTINCT lower(brand_name) AS brand_key, lower(name) AS listing_name
    FROM extract_listings JOIN page_sources USING (source)
    WHERE brand_name IS NOT NULL
), pairs AS (
    SELECT brand_key, listing_name, product_id,
        regexp_extract_all(listing_name, '[\pL\p{Nd}]+') AS listing_words,
        regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+') AS product_words,
        len(list_intersect(listing_words, product_words))
            / nullif(len(list_distinct(listing_words || product_words)), 0) AS similarity
    FROM listed JOIN stg_products ON brand_key = lower(brand_name)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND similarity >= 0.6
)
SELECT DISTINCT ON (brand_key, listing_name) brand_key, listing_name, product_id, similarity
FROM listed LEFT JOIN pairs USING (brand_key, listing_name)
ORDER BY similarity DESC, product_id
