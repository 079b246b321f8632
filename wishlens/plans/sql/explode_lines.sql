SELECT source, snapshot_date, line_number, url, line AS content
FROM snapshot_lines LEFT JOIN page_sources USING (source)
