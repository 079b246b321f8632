-- The copy of each review that staging keeps, with its key and date.
SELECT *,
    md5(concat(author_id, product_id, submission_time, review_text)) AS review_id,
    try_cast(regexp_extract(submission_time, '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS review_date
FROM (
    SELECT DISTINCT ON (author_id, product_id, submission_time, review_text) *
    FROM raw_reviews
    ORDER BY rating, is_recommended, review_title, skin_tone, skin_type
)
