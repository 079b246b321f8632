SELECT brand_name, division, is_focal, review_count, avg_rating, desire_rate, complaint_rate,
    row_number() OVER (ORDER BY avg_rating, brand_name)::INT AS rating_rank,
    row_number() OVER (ORDER BY complaint_rate, brand_name)::INT AS complaint_rank
FROM (SELECT * FROM competitor_benchmarks WHERE is_focal UNION ALL SELECT * FROM top_competitors)
