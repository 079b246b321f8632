SELECT * FROM competitor_benchmarks WHERE NOT is_focal ORDER BY review_count DESC, brand_name LIMIT 5
