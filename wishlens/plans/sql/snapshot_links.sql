-- Each line, with what precedes the target of its first link and what follows it. Without a link, the latter is null.
SELECT * EXCLUDE (parts), parts.link_start, if(parts.target = '', NULL, parts.after_link) AS after_link
FROM (
    SELECT *, struct_insert(
        regexp_extract(
            line[instr(line, '](') + 1:], '^(\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*\))(.*)', ['target', 'after_link']
        ),
        link_start := split_part(line, '](', 1)
    ) AS parts
    FROM snapshot_lines
)
