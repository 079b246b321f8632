SELECT arrival_id, review_id, product_id, brand_name,
    if(brand_name IS NULL, NULL, lower(brand_name) IN (FROM focal_spellings)) AS is_focal,
    rating, review_date, sentiment_bucket, complaint_flag, desire_flag, desire_category
FROM deliveries
