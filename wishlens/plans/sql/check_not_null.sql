SELECT review_id, product_id, author_id, rating,
    concat_ws(',', if(product_id IS NULL, 'product_id', NULL), if(author_id IS NULL, 'author_id', NULL),
        if(rating IS NULL, 'rating', NULL)) AS missing_columns
FROM stg_reviews
WHERE missing_columns != ''
