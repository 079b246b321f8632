SELECT column_name, bad_value, count(*) AS n_records
FROM (
    SELECT 'rating' AS column_name, rating::VARCHAR AS bad_value FROM raw_reviews
    WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'skin_type', skin_type FROM raw_reviews
    WHERE skin_type NOT IN ('oily', 'dry', 'combination', 'normal', 'sensitive')
    UNION ALL
    SELECT 'is_recommended', is_recommended FROM raw_reviews
    WHERE upper(is_recommended) NOT IN ('TRUE', 'FALSE', '1', '0')
)
GROUP BY ALL
