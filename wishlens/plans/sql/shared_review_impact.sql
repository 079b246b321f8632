WITH once AS (
    SELECT *
    FROM fct_reviews
    WHERE is_focal AND desire_flag AND desire_category IS NOT NULL
    QUALIFY author_id IS NULL OR review_date IS NULL
        OR row_number() OVER (PARTITION BY author_id, review_date, review_text ORDER BY rating) = 1
), unshared AS (
    SELECT desire_category, count(*) AS unshared_count,
        round(10000 * count(*) * sum(5 - rating::BIGINT) / (sum(count(*)) OVER () * count(rating))) / 10000
            AS unshared_score
    FROM once
    GROUP BY desire_category
)
SELECT desire_category, desire_count, opportunity_score,
    row_number() OVER (ORDER BY opportunity_score DESC NULLS LAST, desire_category)::INT AS opportunity_rank,
    unshared_count, unshared_score,
    row_number() OVER (ORDER BY unshared_score DESC NULLS LAST, desire_category)::INT AS unshared_rank
FROM whitespace_summary JOIN unshared USING (desire_category)
