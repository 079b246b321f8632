SELECT source, snapshot_date, generate_subscripts(lines, 1)::INT AS line_number, unnest(lines) AS line
FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM snapshots)
