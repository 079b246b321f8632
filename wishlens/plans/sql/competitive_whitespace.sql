WITH rivals AS (
    SELECT DISTINCT desire_category, brand_key, product_key
    FROM listing_terms
    WHERE brand_key IN (SELECT lower(brand_name) FROM peer_set WHERE NOT is_focal)
), themes AS (
    SELECT desire_category, unique_reviewers, avg_rating, catalog_products,
        count(DISTINCT brand_key) AS peers_covering, count(product_key) AS peer_products
    FROM whitespace_summary JOIN catalog_gap USING (desire_category) LEFT JOIN rivals USING (desire_category)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY unique_reviewers DESC)::INT AS demand_rank,
    rank() OVER (ORDER BY avg_rating)::INT AS frustration_rank,
    rank() OVER (ORDER BY peers_covering)::INT AS coverage_rank
FROM themes
