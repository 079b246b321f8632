SELECT count(*) AS total_reviews, round(100 * sum(rating) / count(rating)) / 100 AS avg_rating,
    round(1000 * count(*) FILTER (desire_flag) / nullif(count(*), 0)) / 10 AS desire_rate,
    count(*) FILTER (desire_flag) AS desire_count,
    round_even(100 / nullif(desire_rate, 0), 0)::BIGINT AS one_in_n
FROM fct_reviews
WHERE is_focal
