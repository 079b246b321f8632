SELECT focal / 100 AS focal_rating, peers / 100 AS peer_rating, round(focal - peers) / 100 AS delta,
    if(delta >= 0, 'above', 'below') AS direction
FROM (
    SELECT
        coalesce(first(round(100 * avg_rating) ORDER BY review_count DESC, brand_name) FILTER (is_focal), 0)
            AS focal,
        coalesce(avg(round(100 * avg_rating)) FILTER (NOT is_focal), 0) AS peers
    FROM peer_set
)
