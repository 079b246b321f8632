SELECT DISTINCT ON (author_id, product_id, submission_time, review_text) *,
    [author_id, product_id, submission_time, review_text] AS identity
FROM deliveries
ORDER BY arrived_at DESC, arrival_id DESC
