SELECT source || '-' || snapshot_date || '.md' AS file_name, source, snapshot_date,
    nullif(regexp_replace(regexp_extract(lower(url), '^\w+://([^/?#]*@)?([^/?#:]*)', 2), '^www\.', ''), '')
        AS site,
    length(content) AS n_chars
FROM snapshots LEFT JOIN page_sources USING (source)
