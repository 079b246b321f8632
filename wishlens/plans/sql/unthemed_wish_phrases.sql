WITH wishes AS (
    SELECT desire_category IS NOT NULL AS themed, regexp_extract_all(lower(review_text), '[\pL\p{Nd}]+') AS words
    FROM fct_reviews
    WHERE desire_flag
), counts AS (
    SELECT phrase, count(*) FILTER (NOT themed) AS unthemed_reviews, count(*) FILTER (themed) AS themed_reviews
    FROM (
        SELECT themed, unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS phrase
        FROM wishes
    )
    GROUP BY phrase
)
SELECT phrase, row_number() OVER (ORDER BY unthemed_reviews DESC, phrase)::INT AS phrase_rank,
    unthemed_reviews, themed_reviews
FROM counts
WHERE unthemed_reviews > 0
    AND unthemed_reviews * (SELECT count(*) FROM wishes WHERE themed)
        >= 5 * themed_reviews * (SELECT count(*) FROM wishes WHERE NOT themed)
QUALIFY phrase_rank <= 100
