WITH records AS (
    SELECT 'stg_catalog' AS relation, to_json(t) AS record FROM stg_catalog AS t
    UNION ALL SELECT 'stg_reviews', to_json(t) FROM stg_reviews AS t
    UNION ALL SELECT 'stg_products', to_json(t) FROM stg_products AS t
    UNION ALL SELECT 'fct_reviews', to_json(t) FROM fct_reviews AS t
    UNION ALL SELECT 'dim_products', to_json(t) FROM dim_products AS t
    UNION ALL SELECT 'dim_brands', to_json(t) FROM dim_brands AS t
    UNION ALL SELECT 'whitespace_summary', to_json(t) FROM whitespace_summary AS t
    UNION ALL SELECT 'product_performance', to_json(t) FROM product_performance AS t
    UNION ALL SELECT 'sentiment_over_time', to_json(t) FROM sentiment_over_time AS t
    UNION ALL SELECT 'competitor_benchmarks', to_json(t) FROM competitor_benchmarks AS t
), required(relation, names) AS (VALUES
    -- The first column is the key, except in stg_catalog, which has none.
    ('stg_catalog', ['line_number', 'source_name', 'source_url', 'content_text']),
    ('stg_reviews', ['review_id', 'product_id', 'author_id', 'rating']),
    ('stg_products', ['product_id', 'product_name', 'price_tier']),
    ('fct_reviews', ['review_id', 'product_id', 'author_id', 'rating', 'is_focal', 'sentiment_bucket',
        'complaint_flag', 'desire_flag']),
    ('dim_products', ['product_id', 'product_name', 'brand', 'price_tier', 'division']),
    ('dim_brands', ['brand_id', 'brand_name', 'division']),
    ('whitespace_summary', ['desire_category', 'desire_count', 'opportunity_score']),
    ('product_performance', ['product_id', 'product_name', 'review_count', 'avg_rating']),
    ('sentiment_over_time', ['review_month', 'review_count']),
    ('competitor_benchmarks', ['brand_name', 'is_focal', 'review_count'])
), domains(relations, column_name, accepted) AS (VALUES
    (['stg_products', 'dim_products'], 'price_tier', ['budget', 'mid', 'premium']),
    (['fct_reviews'], 'sentiment_bucket', ['positive', 'neutral', 'negative']),
    (['dim_products', 'dim_brands'], 'division', ['Luxe', 'Consumer Products', 'Dermatological', 'Professional']),
    (['fct_reviews'], 'desire_category', (SELECT list(label) FROM rule_terms WHERE rule_set = 'theme'))
), checks AS (
    SELECT relation, unnest(names) AS column_name, 'not_null' AS check_name, []::VARCHAR[] AS accepted FROM required
    UNION ALL SELECT relation, names[1], 'unique', [] FROM required WHERE relation != 'stg_catalog'
    UNION ALL SELECT unnest(relations), column_name, 'accepted_values', accepted FROM domains
    UNION ALL SELECT 'fct_reviews', 'product_id', 'relationships', list(product_id) FROM dim_products
    UNION ALL SELECT 'dim_products', 'brand', 'relationships', list(brand_name) FROM dim_brands
), cells AS (
    SELECT relation, column_name, record ->> column_name AS value, count(*) AS holders
    FROM records JOIN (SELECT DISTINCT relation, column_name FROM checks) USING (relation)
    GROUP BY ALL
)
SELECT relation, column_name, check_name,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(check_name = 'not_null', holders, 0)
        WHEN check_name = 'unique' AND holders > 1 THEN 1
        WHEN check_name = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1
        WHEN check_name = 'relationships' AND NOT list_contains(accepted, value) THEN holders
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM checks LEFT JOIN cells USING (relation, column_name)
GROUP BY relation, column_name, check_name
