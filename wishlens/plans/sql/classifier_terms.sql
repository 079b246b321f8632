-- Each classifier term with its regular expression, in which only the dot is special.
SELECT *, replace(regexp_escape(term), '\.', '.') AS pattern
FROM rule_terms
WHERE rule_set IN ('complaint', 'desire', 'theme')
