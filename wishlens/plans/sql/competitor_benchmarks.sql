SELECT facts.brand_name, division, is_focal, count(*) AS review_count,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(1000 * count(*) FILTER (is_recommended) / review_count) / 10 AS pct_recommended,
    round(1000 * count(*) FILTER (desire_flag) / review_count) / 10 AS desire_rate,
    round(1000 * count(*) FILTER (complaint_flag) / review_count) / 10 AS complaint_rate,
    count(DISTINCT product_id) AS product_count
FROM branded_facts AS facts JOIN dim_brands ON brand_key = lower(dim_brands.brand_name)
GROUP BY facts.brand_name, division, is_focal
HAVING review_count >= 50
