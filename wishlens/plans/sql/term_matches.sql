-- Each distinct review text with each classifier term that matches it.
SELECT review_text, rule_set, label, priority, term, pattern
FROM (SELECT DISTINCT review_text, lower(review_text) AS text FROM raw_reviews)
JOIN classifier_terms
    ON CASE WHEN contains(text, split_part(term, '.', 1)) THEN regexp_matches(text, pattern) ELSE false END
