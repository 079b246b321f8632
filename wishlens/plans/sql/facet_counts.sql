SELECT DISTINCT source, snapshot_date, link.facet, link.skus::BIGINT AS sku_count
FROM (
    SELECT *, regexp_extract(link_start, '^- \[(.+) \((\d{1,9})\)$', ['facet', 'skus']) AS link
    FROM snapshot_links
    WHERE after_link = ''
)
WHERE link.facet != ''
