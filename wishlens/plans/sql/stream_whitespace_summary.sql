SELECT desire_category, count(*) AS desire_count,
    round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_of_all_desires,
    round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    count(*) FILTER (sentiment_bucket = 'negative') AS negative_review_count,
    count(DISTINCT product_id) AS product_count, count(DISTINCT author_id) AS unique_reviewers,
    round(10000 * count(*) * sum(5 - rating::BIGINT) / (sum(count(*)) OVER () * count(rating))) / 10000
        AS opportunity_score
FROM latest_deliveries
WHERE lower(brand_name) IN (FROM focal_spellings) AND desire_flag AND desire_category IS NOT NULL
    AND product_id IS NOT NULL
GROUP BY desire_category
