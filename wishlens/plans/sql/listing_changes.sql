WITH steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY source ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT source, snapshot_date FROM listing_prices)
)
SELECT source, snapshot_date, product_key, previous_date,
    CASE
        WHEN new_price > old_price THEN 'price_up'
        WHEN new_price < old_price THEN 'price_down'
        ELSE if(old_price IS NULL, 'added', 'removed')
    END AS change_type,
    old_price, new_price
FROM steps
JOIN (SELECT DISTINCT source, product_key FROM listing_prices) USING (source)
LEFT JOIN listing_prices AS earlier(source, previous_date, product_key, old_price)
    USING (source, previous_date, product_key)
LEFT JOIN listing_prices AS later(source, snapshot_date, product_key, new_price)
    USING (source, snapshot_date, product_key)
WHERE previous_date IS NOT NULL AND old_price IS DISTINCT FROM new_price
