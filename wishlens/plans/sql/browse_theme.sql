SELECT desire_category,
    row_number() OVER (PARTITION BY desire_category ORDER BY review_id, review_text, rating, product_name)::INT
        AS review_rank,
    product_name AS product, rating, review_text AS review
FROM desire_evidence
WHERE desire_category IS NOT NULL
QUALIFY review_rank <= 50
