SELECT fetch_id, source, fetched_at,
    CASE
        WHEN error_message IS NOT NULL THEN 'failed'
        WHEN length(coalesce(content, '')) < 100 THEN 'too_short'
        ELSE 'superseded'
    END AS reason,
    error_message
FROM page_fetches ANTI JOIN write_snapshots USING (fetch_id)
