WITH themes AS (
    SELECT brand_key, desire_category, count(*) AS desire_count,
        round(1000 * count(*) / sum(count(*)) OVER brand) / 10 AS pct_of_all_desires,
        round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
        count(*) FILTER (sentiment_bucket = 'negative') AS negative_review_count,
        count(DISTINCT product_id) AS product_count, count(DISTINCT author_id) AS unique_reviewers,
        round(10000 * count(*) * sum(5 - rating::BIGINT) / (sum(count(*)) OVER brand * count(rating))) / 10000
            AS opportunity_score
    FROM branded_facts
    WHERE desire_flag AND desire_category IS NOT NULL AND brand_key IS NOT NULL
    GROUP BY brand_key, desire_category
    WINDOW brand AS (PARTITION BY brand_key)
)
SELECT *,
    row_number() OVER (PARTITION BY brand_key ORDER BY opportunity_score DESC NULLS LAST, desire_category)::INT
        AS opportunity_rank,
    desire_count / sum(desire_count) OVER (PARTITION BY brand_key) / (
        SELECT sum(if(desire_category = own.desire_category, desire_count, NULL)) / sum(desire_count)
        FROM themes
        WHERE brand_key != own.brand_key
    ) AS market_lift
FROM themes AS own
