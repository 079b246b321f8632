WITH months AS (
    SELECT product_id, date_trunc('month', review_date)::DATE AS review_month, count(*) AS review_count,
        count(*) FILTER (complaint_flag) AS complaint_count,
        list_min([
            {'rarity': -entry.value::BIGINT, 'theme': entry.key}
            FOR entry IN map_entries(histogram(desire_category) FILTER (complaint_flag))
        ]).theme AS top_theme
    FROM fct_reviews
    WHERE review_date IS NOT NULL
    GROUP BY product_id, review_month
), compared AS (
    SELECT months.* EXCLUDE (top_theme), sum(earlier.review_count)::BIGINT AS baseline_reviews,
        sum(earlier.complaint_count)::BIGINT AS baseline_complaints, months.top_theme
    FROM months
    JOIN months AS earlier ON earlier.product_id = months.product_id
        AND date_diff('month', earlier.review_month, months.review_month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT * FROM compared
WHERE review_count >= 10 AND baseline_reviews >= 10 AND complaint_count >= 5
    AND complaint_count * baseline_reviews >= 2 * baseline_complaints * review_count
