WITH categories AS (
    SELECT product_id, coalesce(first(label ORDER BY priority, label), 'Other') AS category
    FROM stg_products LEFT JOIN rule_terms ON rule_set = 'category' AND contains(lower(product_name), term)
    GROUP BY product_id
)
SELECT category, price_tier, count(*) AS review_count, count(*) FILTER (desire_flag) AS desire_count,
    round(1000 * desire_count / review_count) / 10 AS desire_rate,
    count(*) FILTER (desire_flag AND is_focal) AS focal_desire_count,
    list_min([
        {'rarity': -entry.value::BIGINT, 'theme': entry.key}
        FOR entry IN map_entries(histogram(desire_category) FILTER (desire_flag))
    ]).theme AS top_theme
FROM branded_facts JOIN categories USING (product_id)
GROUP BY ROLLUP (category, price_tier)
HAVING review_count > 0
