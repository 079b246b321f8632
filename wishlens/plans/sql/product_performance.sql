WITH top_themes AS (
    SELECT DISTINCT ON (product_id) product_id, desire_category AS top_theme
    FROM fct_reviews
    WHERE desire_category IS NOT NULL
    GROUP BY product_id, desire_category
    ORDER BY count(*) DESC, desire_category
)
SELECT product_id, product_name, price_usd, price_tier, count(*) AS review_count,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(1000 * count(*) FILTER (is_recommended) / count(*)) / 10 AS pct_recommended,
    count(*) FILTER (desire_flag) AS desire_count, count(*) FILTER (complaint_flag) AS complaint_count,
    round(1000 * desire_count / review_count) / 10 AS desire_rate,
    round(1000 * complaint_count / review_count) / 10 AS complaint_rate,
    round(1000000 * desire_count * complaint_count / (review_count * review_count)) / 10000 AS whitespace_score,
    any_value(top_theme) AS top_desire_category
FROM branded_facts LEFT JOIN top_themes USING (product_id)
WHERE is_focal
GROUP BY product_id, product_name, price_usd, price_tier
HAVING review_count >= 5
