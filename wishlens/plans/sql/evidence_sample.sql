SELECT row_number() OVER (ORDER BY review_id, review_text, rating, product_name)::INT AS sample_rank, *
FROM desire_evidence
QUALIFY sample_rank <= 2000
