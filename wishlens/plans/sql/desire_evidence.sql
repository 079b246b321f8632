SELECT review_id, review_text, rating, desire_category, sentiment_bucket, product_name
FROM branded_facts
WHERE is_focal AND desire_flag
