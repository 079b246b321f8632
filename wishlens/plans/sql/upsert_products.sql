WITH latest AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, brand_name, price_usd,
        if(price_usd < 25, 'budget', if(price_usd <= 50, 'mid', 'premium')) AS price_tier
    FROM (SELECT * FROM raw_reviews UNION ALL BY NAME SELECT * FROM review_arrivals)
    ORDER BY submission_time DESC NULLS LAST, product_name, brand_name, price_usd
)
SELECT latest.*,
    CASE
        WHEN stored.price_tier IS NULL THEN 'inserted'
        WHEN to_json(latest) = to_json(stored) THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM latest LEFT JOIN stg_products AS stored ON latest.product_id IS NOT DISTINCT FROM stored.product_id
