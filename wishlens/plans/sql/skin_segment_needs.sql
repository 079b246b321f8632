WITH segmented AS (
    SELECT *, unnest(['skin_type', 'skin_tone']) AS trait, unnest([skin_type, skin_tone]) AS stated
    FROM fct_reviews
    WHERE is_focal
), sized AS (
    SELECT *, coalesce(nullif(trim(lower(stated), ' '), ''), 'unknown') AS segment,
        count(*) OVER (PARTITION BY trait, segment) AS segment_reviews,
        count(*) FILTER (desire_flag) OVER (PARTITION BY trait, desire_category)
            / count(*) OVER (PARTITION BY trait) AS overall_share
    FROM segmented
)
SELECT trait, segment, desire_category, count(*) AS desire_count, count(DISTINCT author_id) AS unique_reviewers,
    segment_reviews, count(*) / segment_reviews / overall_share AS lift
FROM sized
WHERE desire_flag AND desire_category IS NOT NULL
GROUP BY trait, segment, desire_category, segment_reviews, overall_share
