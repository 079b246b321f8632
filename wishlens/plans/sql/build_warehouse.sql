SELECT relation, if(relation LIKE 'stg%', 'staging', 'mart') AS layer,
    if(relation LIKE 'stg%', 'view', 'table') AS materialized, row_count
FROM (VALUES
    ('stg_reviews', (SELECT count(*) FROM stg_reviews)),
    ('stg_products', (SELECT count(*) FROM stg_products)),
    ('stg_catalog', (SELECT count(*) FROM stg_catalog)),
    ('fct_reviews', (SELECT count(*) FROM fct_reviews)),
    ('dim_products', (SELECT count(*) FROM dim_products)),
    ('dim_brands', (SELECT count(*) FROM dim_brands)),
    ('whitespace_summary', (SELECT count(*) FROM whitespace_summary)),
    ('product_performance', (SELECT count(*) FROM product_performance)),
    ('sentiment_over_time', (SELECT count(*) FROM sentiment_over_time)),
    ('competitor_benchmarks', (SELECT count(*) FROM competitor_benchmarks))
) AS sizes(relation, row_count)
