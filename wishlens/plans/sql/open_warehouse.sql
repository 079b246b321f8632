WITH profiles(relation, column_name, profile) AS (
    SELECT 'fct_reviews', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM fct_reviews) ON *)
    UNION ALL
    SELECT 'dim_products', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM dim_products) ON *)
    UNION ALL
    SELECT 'dim_brands', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM dim_brands) ON *)
    UNION ALL
    SELECT 'whitespace_summary', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM whitespace_summary) ON *)
    UNION ALL
    SELECT 'product_performance', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM product_performance) ON *)
    UNION ALL
    SELECT 'sentiment_over_time', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM sentiment_over_time) ON *)
    UNION ALL
    SELECT 'competitor_benchmarks', * FROM (UNPIVOT (
        SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM competitor_benchmarks) ON *)
)
SELECT relation, column_name,
    CASE profile[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(profile[1]) END AS data_type,
    profile[2] AS row_count, profile[2] - profile[3] AS null_count, profile[4] AS distinct_count
FROM profiles
