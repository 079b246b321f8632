SELECT dataset, row_count, coalesce(reviews, 0)::BIGINT AS reviews_covered
FROM (
    SELECT 'kpis' AS dataset, count(*) AS row_count, sum(total_reviews) AS reviews FROM headline_kpis
    UNION ALL SELECT 'ratings', count(*), sum(cnt) FROM rating_distribution
    UNION ALL SELECT 'months', count(*), sum(review_count) FROM sentiment_over_time
    UNION ALL SELECT 'themes', count(*), sum(desire_count) FROM whitespace_summary
    UNION ALL SELECT 'evidence', count(*), count(*) FROM evidence_sample
    UNION ALL SELECT 'brands', count(*), sum(review_count) FROM competitor_benchmarks
)
