WITH text_themes AS (
    SELECT DISTINCT review_text, label AS theme FROM term_matches WHERE rule_set = 'theme'
), mentions AS (
    SELECT review_text, author_id, theme FROM fct_reviews JOIN text_themes USING (review_text) WHERE desire_flag
), author_themes AS (
    SELECT DISTINCT author_id, theme FROM mentions
), by_review AS (
    SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS reviews
    FROM mentions AS a JOIN text_themes AS b ON a.review_text = b.review_text AND a.theme < b.theme
    GROUP BY ALL
), by_author AS (
    SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS authors
    FROM author_themes AS a JOIN author_themes AS b ON a.author_id = b.author_id AND a.theme < b.theme
    GROUP BY ALL
), pairs AS (
    SELECT theme_a, theme_b, coalesce(reviews, 0) AS both_reviews, coalesce(authors, 0) AS both_authors
    FROM by_review FULL JOIN by_author USING (theme_a, theme_b)
)
SELECT *,
    both_reviews * (SELECT count(*) FROM fct_reviews WHERE desire_flag)
        / (SELECT count(*) FROM mentions WHERE theme = theme_a)
        / (SELECT count(*) FROM mentions WHERE theme = theme_b) AS lift
FROM pairs
