WITH worded AS (
    SELECT side, id, text, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, md5(text) AS digest,
           unnest(list_transform(range(len(words) - width + 1), lambda i: hash(words[i + 1:i + width]))) AS shingle
    FROM worded, widths
    WHERE len(words) >= width AND (side = 'document' OR width = least(len(words), 5))
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, digest) AS size FROM shingles WHERE side = 'item'
)
SELECT DISTINCT found.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, size AS item_shingles,
       count(*) / size AS containment
FROM shingles AS found JOIN items USING (shingle)
WHERE found.side = 'document'
GROUP BY found.id, found.digest, items.id, items.digest, size
HAVING 5 * count(*) >= 4 * size
