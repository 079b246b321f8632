WITH keywords AS (
    SELECT label AS desire_category, list(DISTINCT term) AS terms
    FROM rule_terms
    WHERE rule_set = 'quote'
    GROUP BY label
), scored AS (
    SELECT *, len([term FOR term IN terms IF contains(lower(review_text), term)])::INT AS keyword_score
    FROM desire_evidence JOIN keywords USING (desire_category)
), quotes AS (
    (
        SELECT DISTINCT ON (desire_category) desire_category, review_id, rating, keyword_score, review_text
        FROM scored JOIN (VALUES (2), (3), (4)) AS ceilings(stars) ON rating <= stars
        WHERE keyword_score > 0
        ORDER BY stars, keyword_score DESC, rating, review_id, review_text
    )
    UNION ALL
    SELECT desire_category, review_id, rating, 0, quote_text
    FROM lowest_rated_quote ANTI JOIN keywords USING (desire_category)
)
SELECT desire_category, review_id, rating, keyword_score, coalesce(review_text, '') AS quote_text
FROM whitespace_summary LEFT JOIN quotes USING (desire_category)
