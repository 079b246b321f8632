WITH panel_rows(panel, item, key_columns, cells) AS (
    SELECT 'headline_kpis', '', 0, to_json(shown) FROM headline_kpis AS shown
    UNION ALL SELECT 'rating_distribution', concat(rating), 1, to_json(shown) FROM rating_distribution AS shown
    UNION ALL SELECT 'sentiment_breakdown', sentiment, 1, to_json(shown) FROM sentiment_breakdown AS shown
    UNION ALL SELECT 'supported_months', concat(review_month), 1, to_json(shown) FROM supported_months AS shown
    UNION ALL SELECT 'whitespace_summary', desire_category, 1, to_json(shown) FROM whitespace_summary AS shown
    UNION ALL SELECT 'browse_theme', desire_category || '|' || review_rank, 2, to_json(shown) FROM browse_theme AS shown
    UNION ALL SELECT 'peer_set', brand_name, 1, to_json(shown) FROM peer_set AS shown
    UNION ALL SELECT 'peer_rating_delta', '', 0, to_json(shown) FROM peer_rating_delta AS shown
    UNION ALL SELECT 'opportunity_brief', desire_category, 1, to_json(shown) FROM opportunity_brief AS shown
), fields AS (
    SELECT *, unnest(json_keys(cells)[key_columns + 1:]) AS field FROM panel_rows
)
SELECT panel, item, field,
    if(json_type(cells, field) IN ('VARCHAR', 'BOOLEAN'), NULL, cells ->> field)::DOUBLE AS number_value,
    if(number_value IS NULL, cells ->> field, NULL) AS text_value
FROM fields
