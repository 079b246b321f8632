SELECT review_month, row_number() OVER (ORDER BY review_month)::INT AS month_rank,
    avg_rating, desire_rate, review_count
FROM sentiment_over_time
WHERE review_count >= 10
