SELECT DISTINCT ON (source, snapshot_date) source, snapshot_date, content, fetch_id
FROM (
    SELECT * FROM snapshots
    UNION ALL BY NAME
    SELECT *, fetched_at::DATE AS snapshot_date FROM page_fetches
    WHERE error_message IS NULL AND length(content) >= 100
)
ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
