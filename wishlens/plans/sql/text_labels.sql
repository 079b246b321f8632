SELECT review_text, bool_or(rule_set = 'complaint') AS complains, bool_or(rule_set = 'desire') AS desires,
    first(label ORDER BY priority, label) FILTER (rule_set = 'theme') AS theme
FROM term_matches
GROUP BY review_text
