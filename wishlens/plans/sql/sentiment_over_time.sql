SELECT date_trunc('month', review_date)::DATE AS review_month, count(*) AS review_count,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    count(*) FILTER (desire_flag) AS desire_count, count(*) FILTER (complaint_flag) AS complaint_count,
    round(1000 * desire_count / review_count) / 10 AS desire_rate,
    round(1000 * count(*) FILTER (sentiment_bucket = 'positive') / review_count) / 10 AS positive_rate,
    round(1000 * count(*) FILTER (sentiment_bucket = 'negative') / review_count) / 10 AS negative_rate
FROM fct_reviews
WHERE is_focal AND review_date IS NOT NULL
GROUP BY review_month
