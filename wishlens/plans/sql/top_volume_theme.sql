SELECT * FROM whitespace_summary ORDER BY desire_count DESC, desire_category LIMIT 1
