SELECT * FROM whitespace_summary ORDER BY avg_rating, desire_category LIMIT 1
