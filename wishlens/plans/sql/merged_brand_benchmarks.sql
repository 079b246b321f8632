SELECT lower(stg_products.brand_name) AS brand_key,
    bool_or(lower(stg_products.brand_name) IN (FROM focal_spellings)) AS is_focal, count(*) AS review_count,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(1000 * count(*) FILTER (desires) / review_count) / 10 AS desire_rate,
    round(1000 * count(*) FILTER (complains OR rating <= 2) / review_count) / 10 AS complaint_rate,
    count(DISTINCT product_id) AS product_count, count(is_recommended) AS answered_count,
    round(1000 * count(*) FILTER (upper(is_recommended) IN ('TRUE', '1', '1.0')) / nullif(answered_count, 0)) / 10
        AS pct_recommended
FROM kept_reviews JOIN stg_products USING (product_id) LEFT JOIN text_labels USING (review_text)
WHERE stg_products.brand_name IS NOT NULL
GROUP BY brand_key
HAVING review_count >= 50
