WITH changes AS (
    SELECT later.product_id, later.valid_from AS changed_on, earlier.price_usd AS old_price,
        later.price_usd AS new_price,
        greatest(changed_on - 90, lag(changed_on) OVER in_order) AS first_day,
        least(changed_on + 90, lead(changed_on) OVER in_order) - 1 AS last_day
    FROM product_history AS earlier
    JOIN product_history AS later ON later.product_id = earlier.product_id AND later.version = earlier.version + 1
    WHERE old_price != new_price AND (old_price + new_price)::VARCHAR != 'nan'
    WINDOW in_order AS (PARTITION BY later.product_id ORDER BY later.valid_from)
), nearby AS (
    SELECT changes.*, rating, complaint_flag, review_date < changed_on AS is_before
    FROM changes
    LEFT JOIN fct_reviews ON fct_reviews.product_id = changes.product_id AND review_date BETWEEN first_day AND last_day
)
SELECT product_id, changed_on, old_price, new_price,
    count(*) FILTER (is_before) AS reviews_before,
    round(100 * sum(rating) FILTER (is_before) / count(rating) FILTER (is_before)) / 100 AS rating_before,
    round(1000 * sum(complaint_flag::INT) FILTER (is_before) / reviews_before) / 10 AS complaint_rate_before,
    count(*) FILTER (NOT is_before) AS reviews_after,
    round(100 * sum(rating) FILTER (NOT is_before) / count(rating) FILTER (NOT is_before)) / 100 AS rating_after,
    round(1000 * sum(complaint_flag::INT) FILTER (NOT is_before) / reviews_after) / 10 AS complaint_rate_after
FROM nearby
GROUP BY product_id, changed_on, old_price, new_price
