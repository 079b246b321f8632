WITH signals AS (
    SELECT review_text, bool_or(rule_set = 'complaint') AS complains, bool_or(rule_set = 'desire') AS desires
    FROM (SELECT DISTINCT review_text, lower(review_text) AS text FROM merge_review_arrivals)
    JOIN classifier_terms
        ON CASE WHEN contains(text, split_part(term, '.', 1)) THEN regexp_matches(text, pattern) ELSE false END
    WHERE rule_set != 'theme'
    GROUP BY review_text
), months AS (
    SELECT date_trunc('month', review_date)::DATE AS review_month, count(*) AS review_count,
        round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
        count(*) FILTER (desires) AS desire_count, count(*) FILTER (complains OR rating <= 2) AS complaint_count,
        round(1000 * desire_count / review_count) / 10 AS desire_rate,
        round(1000 * count(*) FILTER (rating >= 4) / review_count) / 10 AS positive_rate,
        round(1000 * count(*) FILTER (rating <= 2 OR rating IS NULL) / review_count) / 10 AS negative_rate
    FROM merge_review_arrivals JOIN upsert_products USING (product_id) LEFT JOIN signals USING (review_text)
    WHERE lower(brand_name) IN (FROM focal_spellings) AND review_date IS NOT NULL
    GROUP BY review_month
)
SELECT months.*,
    CASE
        WHEN stored.review_count IS NULL THEN 'inserted'
        WHEN to_json(months) = to_json(stored) THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM months LEFT JOIN sentiment_over_time AS stored ON months.review_month = stored.review_month
