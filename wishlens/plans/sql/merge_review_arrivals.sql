WITH stored AS (
    SELECT * REPLACE ((upper(is_recommended) IN ('TRUE', '1')) IS TRUE AS is_recommended),
        [author_id, product_id, submission_time, review_text] AS identity
    FROM kept_reviews
)
SELECT review_id, product_id, author_id, rating, review_date, is_recommended, review_title, review_text,
    skin_tone, skin_type, change_type
FROM (
    SELECT *, 'unchanged' AS change_type FROM stored ANTI JOIN latest_deliveries USING (identity)
    UNION ALL BY NAME
    SELECT sent.*,
        CASE
            WHEN stored.review_id IS NULL THEN 'inserted'
            WHEN (sent.rating, sent.is_recommended, sent.review_title, sent.skin_tone, sent.skin_type)
                IS DISTINCT FROM
                (stored.rating, stored.is_recommended, stored.review_title, stored.skin_tone, stored.skin_type)
                THEN 'updated'
            ELSE 'unchanged'
        END AS change_type
    FROM latest_deliveries AS sent LEFT JOIN stored USING (identity)
)
