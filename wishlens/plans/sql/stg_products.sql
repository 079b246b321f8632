SELECT DISTINCT ON (product_id) product_id, product_name, brand_name, price_usd,
    if(price_usd < 25, 'budget', if(price_usd <= 50, 'mid', 'premium')) AS price_tier
FROM raw_reviews
ORDER BY submission_time DESC NULLS LAST, product_name, brand_name, price_usd
