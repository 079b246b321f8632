-- Each delivery once, keyed, typed and labelled.
WITH matched AS (
    SELECT review_text, bool_or(rule_set = 'complaint') AS complains, bool_or(rule_set = 'desire') AS desires,
        first(label ORDER BY priority, label) FILTER (rule_set = 'theme') AS desire_category
    FROM (SELECT DISTINCT review_text, lower(review_text) AS text FROM review_arrivals)
    JOIN classifier_terms
        ON CASE WHEN contains(text, split_part(term, '.', 1)) THEN regexp_matches(text, pattern) ELSE false END
    GROUP BY review_text
)
SELECT DISTINCT
    review_arrivals.* REPLACE (
        (upper(is_recommended) IN ('TRUE', '1')) IS TRUE AS is_recommended,
        coalesce(stg_products.brand_name, review_arrivals.brand_name) AS brand_name
    ),
    md5(concat(author_id, product_id, submission_time, review_text)) AS review_id,
    try_cast(regexp_extract(submission_time, '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS review_date,
    if(rating >= 4, 'positive', if(rating = 3, 'neutral', 'negative')) AS sentiment_bucket,
    (rating <= 2 OR complains) IS TRUE AS complaint_flag, desires IS TRUE AS desire_flag, desire_category
FROM review_arrivals LEFT JOIN stg_products USING (product_id) LEFT JOIN matched USING (review_text)
