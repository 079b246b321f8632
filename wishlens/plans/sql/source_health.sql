WITH errors AS (
    SELECT DISTINCT source, snapshot_date, true AS is_error
    FROM snapshot_lines
    WHERE line LIKE '# %' AND regexp_matches(lower(line), '404|page not found|access denied')
), history AS (
    SELECT *, content != lag(content) OVER (PARTITION BY source ORDER BY snapshot_date) AS changed
    FROM snapshots LEFT JOIN errors USING (source, snapshot_date)
)
SELECT source, url IS NOT NULL AS registered, count(content) AS snapshots, count(is_error) AS error_pages,
    count(DISTINCT content) AS distinct_contents, count(*) FILTER (changed) AS changes,
    max(snapshot_date) AS last_date,
    max(snapshot_date) FILTER (is_error IS NULL AND length(content) >= 100) AS last_good_date
FROM history FULL JOIN page_sources USING (source)
GROUP BY ALL
