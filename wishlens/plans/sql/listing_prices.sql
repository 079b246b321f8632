SELECT source, snapshot_date, lower(name) AS product_key, min(price_low) AS price
FROM extract_listings
GROUP BY ALL
