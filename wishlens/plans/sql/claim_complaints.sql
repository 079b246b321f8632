WITH promises AS (
    SELECT product_id, brand_key, label AS desire_category, min(wording) AS promise
    FROM (SELECT brand_key, product_key AS listing_name, unnest([name, claim]) AS wording FROM current_listings)
    JOIN match_listings_to_products USING (brand_key, listing_name)
    JOIN classifier_terms ON rule_set = 'theme' AND regexp_matches(lower(wording), pattern)
    GROUP BY ALL
), mentions AS (
    SELECT DISTINCT review_text, label AS desire_category, true AS mentioned FROM term_matches WHERE rule_set = 'theme'
)
SELECT product_id, brand_key, desire_category, promise, count(*) AS review_count,
    count(*) FILTER (complaint_flag AND mentioned) AS theme_complaints,
    round(1000 * theme_complaints / review_count) / 10 AS theme_complaint_rate
FROM promises
JOIN (SELECT product_id, review_text, complaint_flag FROM fct_reviews) USING (product_id)
LEFT JOIN mentions USING (review_text, desire_category)
GROUP BY product_id, brand_key, desire_category, promise
