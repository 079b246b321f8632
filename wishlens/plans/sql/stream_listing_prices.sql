SELECT source, product_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    count(*) AS times_seen, arg_max(price, snapshot_date) AS latest_price,
    min(price) AS lowest_price, max(price) AS highest_price
FROM listing_prices
GROUP BY ALL
