-- How often an author's next review rates another product higher.
SELECT origin, target, count(*) AS weight
FROM (
    SELECT product_id AS origin, lead(product_id) OVER history AS target, lead(rating) OVER history - rating AS gain
    FROM fct_reviews
    WHERE author_id IS NOT NULL AND review_date IS NOT NULL AND rating IS NOT NULL
    WINDOW history AS (PARTITION BY author_id ORDER BY review_date, review_id, product_id, rating)
)
WHERE origin != target AND gain > 0
GROUP BY ALL
