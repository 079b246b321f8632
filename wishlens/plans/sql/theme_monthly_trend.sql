WITH dated AS (
    SELECT date_trunc('month', review_date)::DATE AS month, if(desire_flag, desire_category, NULL) AS theme,
        count(*) AS reviews
    FROM fct_reviews
    WHERE is_focal AND review_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT desire_category,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS review_month
    FROM whitespace_summary
), rates AS (
    SELECT desire_category, review_month,
        coalesce(sum(reviews) FILTER (theme = desire_category AND month = review_month), 0)::BIGINT AS desire_count,
        coalesce(sum(reviews) FILTER (theme = desire_category), 0)::BIGINT AS desires_12m,
        coalesce(sum(reviews), 0)::BIGINT AS reviews_12m,
        round(10000 * desires_12m / nullif(reviews_12m, 0)) / 100 AS rate_12m
    FROM calendar LEFT JOIN dated ON date_diff('month', month, review_month) BETWEEN 0 AND 11
    GROUP BY desire_category, review_month
)
SELECT rates.*, round(rates.rate_12m - earlier.rate_12m, 2) AS rate_change
FROM rates
LEFT JOIN rates AS earlier
    ON earlier.desire_category = rates.desire_category AND earlier.review_month + INTERVAL 1 YEAR = rates.review_month
