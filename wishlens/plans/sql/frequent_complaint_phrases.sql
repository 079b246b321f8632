WITH complaints AS (
    SELECT regexp_extract_all(lower(review_text), '[\pL\p{Nd}]+') AS words, count(*) OVER () AS complaint_total
    FROM fct_reviews
    WHERE complaint_flag AND review_text IS NOT NULL
)
SELECT phrase, count(*) AS review_count, complaint_total
FROM (
    SELECT complaint_total,
        unnest(list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)])) AS phrase
    FROM complaints
)
GROUP BY phrase, complaint_total
HAVING 100 * review_count >= complaint_total
