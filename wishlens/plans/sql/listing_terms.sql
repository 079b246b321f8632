-- Each current listing with each theme term that its name or claim matches.
SELECT brand_key, is_focal, product_key, label AS desire_category, term
FROM current_listings
JOIN classifier_terms ON regexp_matches(product_key, pattern) OR regexp_matches(lower(claim), pattern)
WHERE rule_set = 'theme'
