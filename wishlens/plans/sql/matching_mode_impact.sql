WITH at_word_start AS (
    SELECT review_text,
        coalesce(first(label ORDER BY priority, label) FILTER (rule_set = 'theme'), 'Unthemed') AS strict_label
    FROM term_matches
    WHERE regexp_matches(lower(review_text), '(^|[^a-z])' || pattern)
    GROUP BY review_text
    HAVING bool_or(rule_set = 'desire')
), labelled AS (
    SELECT *, if(desire_flag, coalesce(desire_category, 'Unthemed'), 'No desire') AS old_label,
        unnest(['word_start', 'single_line']) AS match_mode
    FROM fct_reviews LEFT JOIN at_word_start USING (review_text)
)
SELECT match_mode, old_label,
    CASE
        WHEN match_mode = 'word_start' THEN coalesce(strict_label, 'No desire')
        WHEN contains(review_text, chr(10)) THEN 'No desire'
        ELSE old_label
    END AS new_label,
    count(*) AS review_count, count(*) FILTER (is_focal) AS focal_count
FROM labelled
GROUP BY ALL
