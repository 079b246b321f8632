SELECT DISTINCT rule.term AS ingredient,
    (SELECT count(*) FROM desire_evidence WHERE regexp_matches(lower(review_text), pattern)) AS desire_mentions,
    (SELECT count(DISTINCT product_key) FROM listing_terms WHERE is_focal AND term = rule.term) AS listed_products,
    (
        SELECT coalesce(max(sku_count), 0)
        FROM facet_counts JOIN current_pages USING (source, snapshot_date)
        WHERE brand_key IN (FROM focal_spellings) AND regexp_matches(lower(facet), pattern)
    ) AS facet_skus
FROM classifier_terms AS rule
WHERE rule_set = 'theme' AND label = 'Key Ingredients'
