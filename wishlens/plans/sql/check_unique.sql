SELECT review_id, count(*) AS n_records FROM stg_reviews GROUP BY review_id HAVING n_records > 1
