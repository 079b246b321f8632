WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY review_text, rule_set, label) = 1 AS alone,
        NOT regexp_matches(lower(review_text), '(^|[^a-z])' || pattern) AS inside_word
    FROM (SELECT DISTINCT * EXCLUDE (priority) FROM term_matches)
)
SELECT rule_set, label, term, count(review_id) AS hits,
    count(review_id) FILTER (inside_word) AS inside_word_hits, count(review_id) FILTER (alone) AS sole_hits
FROM (SELECT DISTINCT rule_set, label, term FROM classifier_terms)
LEFT JOIN found USING (rule_set, label, term)
LEFT JOIN fct_reviews USING (review_text)
GROUP BY ALL
