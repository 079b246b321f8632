SELECT desire_category, desire_count, pct_of_all_desires,
    round(1000 * desire_count / (SELECT total_reviews FROM headline_kpis)) / 10 AS pct_of_reviews
FROM whitespace_summary
