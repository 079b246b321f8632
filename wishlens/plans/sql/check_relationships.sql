SELECT child, orphan_key, count(*) AS n_records
FROM (
    SELECT 'review_arrivals' AS child, product_id AS orphan_key
    FROM review_arrivals ANTI JOIN raw_reviews USING (product_id)
    UNION ALL SELECT 'raw_catalog', source FROM raw_catalog ANTI JOIN page_sources USING (source)
    UNION ALL SELECT 'snapshots', source FROM snapshots ANTI JOIN page_sources USING (source)
)
WHERE orphan_key IS NOT NULL
GROUP BY ALL
