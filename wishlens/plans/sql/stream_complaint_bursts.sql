WITH gaps AS (
    SELECT *,
        arrived_at > lag(arrived_at) OVER (PARTITION BY product_id ORDER BY arrived_at) + INTERVAL 72 HOUR AS opens
    FROM deliveries
    WHERE complaint_flag AND product_id IS NOT NULL
)
SELECT product_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS complaint_count,
    min(rating) AS lowest_rating
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY arrived_at) AS run FROM gaps)
GROUP BY product_id, run
HAVING complaint_count >= 3
