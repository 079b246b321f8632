SELECT rating, count(*) AS cnt FROM fct_reviews WHERE is_focal GROUP BY ALL
