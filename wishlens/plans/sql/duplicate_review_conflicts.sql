SELECT md5(concat(author_id, product_id, submission_time, review_text)) AS review_id, product_id, author_id,
    count(*) AS copies,
    count(DISTINCT (rating, is_recommended, review_title, skin_tone, skin_type)) AS versions,
    min(rating) AS min_rating, max(rating) AS max_rating
FROM raw_reviews
GROUP BY author_id, product_id, submission_time, review_text
HAVING versions > 1
