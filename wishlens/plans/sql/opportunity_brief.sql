SELECT desire_category, summary.desire_count, unique_reviewers, avg_rating, pct_of_reviews,
    coalesce(product_name, '—') AS product_name, coalesce(positioning, '—') AS positioning,
    coalesce(consumer, '—') AS consumer, coalesce(price_tier, '—') AS price_tier, coalesce(gap, '—') AS gap,
    coalesce(curated_quotes.quote_text, best_quote.quote_text) AS quote_text,
    desire_category = (SELECT desire_category FROM top_volume_theme) AS is_top_volume,
    desire_category = (SELECT desire_category FROM most_frustrated_theme) AS is_most_frustrated
FROM whitespace_summary AS summary
JOIN theme_share_of_reviews USING (desire_category)
JOIN best_quote USING (desire_category)
LEFT JOIN theme_concepts USING (desire_category)
LEFT JOIN curated_quotes USING (desire_category)
