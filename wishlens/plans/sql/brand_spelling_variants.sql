WITH spellings AS (
    SELECT brand_name, count(review_id) AS review_count,
        regexp_replace(lower(strip_accents(brand_name)), '[^\pL\p{Nd}]', '', 'g') AS folded_name
    FROM stg_products LEFT JOIN stg_reviews USING (product_id)
    GROUP BY brand_name
)
SELECT brand_name, folded_name, review_count,
    first(brand_name) OVER (PARTITION BY folded_name ORDER BY review_count DESC, brand_name) AS main_spelling,
    lower(brand_name) IN (FROM focal_spellings) AS is_focal
FROM spellings
WHERE folded_name != ''
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
