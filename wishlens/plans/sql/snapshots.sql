SELECT file_name[:-15] AS source, try_cast(file_name[-13:-4] AS DATE) AS snapshot_date, content
FROM snapshot_files
WHERE regexp_full_match(file_name, '(?s).+-\d{4}-\d\d-\d\d\.md') AND snapshot_date IS NOT NULL AND content != ''
