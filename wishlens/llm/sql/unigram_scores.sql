-- The empty string stands for the end token. DuckDB has no CRC-32, so it is worked out bit by bit.
WITH folds AS (
    SELECT doc_id, text, xor(list_reduce(
        flatten([[(ascii(digit) >> bit)::BIGINT & 1 FOR bit IN range(8)]
                 FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384),
        4294967295), 4294967295) % 7 = 2 AS held_out
    FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM folds),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
