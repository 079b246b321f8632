-- Each source's latest snapshot, with the brand that the source lists.
SELECT DISTINCT ON (source) source, snapshot_date, content, lower(brand_name) AS brand_key
FROM snapshots LEFT JOIN page_sources USING (source)
ORDER BY snapshot_date DESC
