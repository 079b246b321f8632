SELECT brand_key,
    row_number() OVER (PARTITION BY brand_key ORDER BY max(review_count) DESC, product_key)::INT AS flagship_rank,
    product_key, max(review_count) AS review_count, min(price_low) AS min_price, max(price_high) AS max_price,
    min(claim) AS claim, count(DISTINCT source) AS source_count
FROM current_listings
WHERE brand_key IS NOT NULL
GROUP BY brand_key, product_key
HAVING count(current_listings.review_count) > 0
QUALIFY flagship_rank <= 10
