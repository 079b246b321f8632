SELECT DISTINCT ON (desire_category) desire_category, review_id, rating, review_text AS quote_text
FROM desire_evidence
WHERE desire_category IS NOT NULL
ORDER BY rating, review_id, review_text
