SELECT sentiment, count(rating) AS review_count
FROM (VALUES ('positive'), ('neutral'), ('negative')) AS buckets(sentiment)
LEFT JOIN fct_reviews ON is_focal AND sentiment_bucket = sentiment
GROUP BY sentiment
