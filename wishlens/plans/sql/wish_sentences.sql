WITH cut AS (
    SELECT *, [
        trim(piece, ' ')
        FOR piece IN regexp_split_to_array(regexp_replace(review_text, '([.!?]) ', '\1' || chr(10), 'g'), '[\r\n]')
        IF trim(piece, ' ') != ''
    ] AS pieces
    FROM fct_reviews
    WHERE desire_flag
), numbered AS (
    SELECT *, generate_subscripts(pieces, 1)::INT AS sentence_no, unnest(pieces) AS sentence FROM cut
), wishing AS (
    SELECT sentence, first(label ORDER BY priority, label) FILTER (rule_set = 'theme') AS sentence_theme
    FROM (SELECT DISTINCT sentence, lower(sentence) AS text FROM numbered)
    JOIN classifier_terms
        ON CASE WHEN contains(text, split_part(term, '.', 1)) THEN regexp_matches(text, pattern) ELSE false END
    GROUP BY sentence
    HAVING bool_or(rule_set = 'desire')
)
SELECT review_id, product_id, is_focal, rating, sentence_no, sentence, desire_category AS review_theme, sentence_theme
FROM numbered JOIN wishing USING (sentence)
