SELECT review_id, product_id, author_id, rating, review_date,
    (upper(is_recommended) IN ('TRUE', '1')) IS TRUE AS is_recommended,
    review_title, review_text, skin_tone, skin_type
FROM kept_reviews
