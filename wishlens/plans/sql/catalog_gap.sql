SELECT desire_category, desire_count, opportunity_score,
    count(DISTINCT product_key) FILTER (is_focal) AS catalog_products, catalog_products = 0 AS is_gap
FROM whitespace_summary LEFT JOIN listing_terms USING (desire_category)
GROUP BY desire_category, desire_count, opportunity_score
