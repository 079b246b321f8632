SELECT
    coalesce((
        SELECT first(label ORDER BY priority, label) FROM rule_terms
        WHERE rule_set = 'category' AND contains(product_key, term)
    ), 'Other') AS category,
    min(price_low) AS min_price, max(price_high) AS max_price, count(DISTINCT product_key) AS product_count
FROM current_listings
WHERE is_focal
GROUP BY category
