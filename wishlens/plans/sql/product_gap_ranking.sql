SELECT product_id, whitespace_score, top_desire_category,
    row_number() OVER (ORDER BY whitespace_score DESC, product_id)::INT AS gap_rank,
    row_number() OVER (PARTITION BY top_desire_category ORDER BY whitespace_score DESC, product_id)::INT
        AS theme_rank
FROM product_performance
