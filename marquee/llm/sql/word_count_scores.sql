WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS word
    FROM (
        -- The CRC-32 of the id's characters, one bit at a time.
        SELECT *, xor(4294967295, list_reduce(
            flatten(list_transform(split(doc_id::VARCHAR, ''),
                                   lambda c: list_transform(range(8), lambda place: (ascii(c) >> place) & 1))),
            lambda crc, digit: xor(crc >> 1, 3988292384 * xor(crc & 1, digit)), 4294967295)) % 10 = 0 AS held_out
        FROM documents
    )
), counts AS (
    SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id, held_out
