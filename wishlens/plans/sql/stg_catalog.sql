SELECT line_number, source AS source_name, url AS source_url, content AS content_text,
    length(content) AS content_length
FROM raw_catalog
WHERE regexp_matches(content, '[^ ]')
