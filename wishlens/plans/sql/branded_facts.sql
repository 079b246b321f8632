-- The review fact with its product's details.
SELECT stg_reviews.*,
    if(brand_name IS NULL, NULL, lower(brand_name) IN (FROM focal_spellings)) AS is_focal,
    if(rating >= 4, 'positive', if(rating = 3, 'neutral', 'negative')) AS sentiment_bucket,
    (rating <= 2 OR complains) IS TRUE AS complaint_flag,
    desires IS TRUE AS desire_flag,
    theme AS desire_category,
    if(desires, review_text, NULL) AS desire_text,
    product_name, brand_name, lower(brand_name) AS brand_key, price_usd, price_tier
FROM stg_reviews JOIN stg_products USING (product_id) LEFT JOIN text_labels USING (review_text)
