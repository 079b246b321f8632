SELECT lower(brand_name) AS brand_key, date_trunc('week', review_date)::DATE AS week_start,
    count(*) AS arrival_count, round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    count(*) FILTER (desire_flag) AS desire_count, count(*) FILTER (complaint_flag) AS complaint_count,
    count(*) FILTER (arrived_at::DATE - review_date > 7) AS late_count
FROM deliveries
WHERE brand_name IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL
