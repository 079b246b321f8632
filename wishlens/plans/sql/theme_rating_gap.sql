SELECT desire_category, avg_rating, brand_avg_rating, round(avg_rating - brand_avg_rating, 2) AS rating_gap,
    row_number() OVER (ORDER BY desire_count DESC, desire_category)::INT AS volume_rank,
    row_number() OVER (ORDER BY avg_rating, desire_category)::INT AS frustration_rank,
    row_number() OVER (ORDER BY opportunity_score DESC NULLS LAST, desire_category)::INT AS opportunity_rank
FROM (SELECT *, (SELECT avg_rating FROM headline_kpis) AS brand_avg_rating FROM whitespace_summary)
