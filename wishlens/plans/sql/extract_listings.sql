WITH marked AS (
    SELECT *,
        CASE
            WHEN line LIKE '### _%' THEN 'editorial'
            WHEN link_start LIKE '## [_%' AND after_link = '' THEN 'grid'
            WHEN link_start LIKE '[![% - _%' AND after_link = '\\' THEN 'tile'
        END AS opens
    FROM snapshot_links
), grouped AS (
    SELECT *,
        max(line_number) FILTER (opens IS NOT NULL OR line LIKE '#%')
            OVER (PARTITION BY source, snapshot_date ORDER BY line_number) AS card_line
    FROM marked
), cards AS (
    SELECT source, snapshot_date, card_line, any_value(opens) AS layout, list(line ORDER BY line_number) AS lines
    FROM grouped
    GROUP BY source, snapshot_date, card_line
), parts AS (
    SELECT *,
        CASE layout
            WHEN 'editorial' THEN lines[1][5:]
            WHEN 'grid' THEN regexp_extract(lines[1], '\[(.*?)\]\(', 1)
            ELSE regexp_extract(lines[1], ' - (.*?)\]\(', 1)
        END AS raw_name,
        CASE layout
            WHEN 'editorial' THEN [l FOR l IN lines IF regexp_full_match(l, '\$[\d,]+\.\d\d')]
            WHEN 'grid' THEN [split_part(l, 'New price', -1) FOR l IN lines
                IF regexp_full_match(l, 'Old price.*New price\$[\d,]+\.\d\d')]
            WHEN 'tile' THEN [split_part(l, '**', 2) FOR l IN lines
                IF regexp_full_match(l, '\*\*\$[\d,]+\.\d\d( - \$[\d,]+\.\d\d)?\*\*.*')]
        END AS prices,
        [l FOR l IN lines[2:] IF trim(l, ' ') != ''][1] AS next_line,
        [l FOR l IN lines IF regexp_full_match(l, '([\d.]+K?|[\d.]+\([\d.]+K?\))\\\\')][1] AS count_line
    FROM cards
)
SELECT source, snapshot_date, card_line AS line_number, layout,
    regexp_replace(trim(raw_name, ' '), ' +', ' ', 'g') AS name,
    CASE
        WHEN layout = 'tile' OR regexp_full_match(trim(next_line, ' '), '\[.*|.*:|One size only') THEN NULL
        WHEN layout = 'editorial' AND next_line = prices[1] THEN NULL
        WHEN layout = 'grid' AND next_line LIKE 'Old price%New price' || prices[1] THEN NULL
        ELSE trim(next_line, ' ')
    END AS claim,
    translate(split_part(prices[1], ' - ', 1), '$,', '')::DOUBLE AS price_low,
    translate(split_part(prices[1], ' - ', -1), '$,', '')::DOUBLE AS price_high,
    if(layout = 'tile', regexp_extract(count_line, '([\d.]+)K?\)?\\', 1)::DOUBLE, NULL)
        .multiply(if(count_line LIKE '%K%', 1000, 1)).round()::BIGINT AS review_count
FROM parts
WHERE len(prices) > 0
