WITH worded AS (
    SELECT source, snapshot_date, regexp_extract_all(lower(content), '[\pL\p{Nd}]+') AS words FROM current_pages
), sized AS (
    SELECT *, count(*) OVER () AS pages, len(words) / avg(len(words)) OVER () AS relative_length FROM worded
), occurrences AS (
    SELECT source, snapshot_date, pages, relative_length, word, count(*) AS times,
        count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM sized)
    GROUP BY source, snapshot_date, pages, relative_length, word
), searches AS (
    SELECT DISTINCT label AS desire_category, unnest(regexp_extract_all(lower(term), '[\pL\p{Nd}]+')) AS word
    FROM rule_terms
    WHERE rule_set = 'theme'
), scores AS (
    SELECT desire_category, source, snapshot_date,
        sum(ln(1 + (pages - holders + 0.5) / (holders + 0.5))
            * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM occurrences JOIN searches USING (word)
    GROUP BY ALL
)
SELECT desire_category,
    row_number() OVER (PARTITION BY desire_category ORDER BY round(score, 6) DESC, source)::INT AS hit_rank,
    source, snapshot_date, score
FROM scores
QUALIFY hit_rank <= 10
