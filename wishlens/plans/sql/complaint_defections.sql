WITH complaints AS (
    SELECT DISTINCT ON (author_id) *
    FROM fct_reviews
    WHERE is_focal AND complaint_flag AND review_date IS NOT NULL
    ORDER BY review_date, review_id, product_id, rating, desire_category
), moves AS (
    SELECT DISTINCT ON (author_id) coalesce(complaints.desire_category, 'Unthemed') AS theme, brand_key,
        later.rating > complaints.rating AS happier, later.review_date - complaints.review_date AS days
    FROM complaints JOIN branded_facts AS later USING (author_id)
    WHERE NOT later.is_focal AND days BETWEEN 1 AND 365
    ORDER BY later.review_date, later.review_id, later.product_id, later.rating
)
SELECT theme, brand_key, count(*) AS authors, count(*) FILTER (happier) AS happier_authors, avg(days) AS avg_days
FROM moves
GROUP BY ALL
