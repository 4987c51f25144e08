-- How many words of each document lie in a window of a benchmark item, and which items those are.
WITH texts AS (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT number, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), found AS (
    SELECT doc.number, item.id::varchar AS item, unnest(range(doc.place, doc.place + len(item.run))) AS hit
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
    WHERE NOT doc.is_item AND item.is_item AND (len(item.run) = 13 OR item.place = 1)
), summed AS (
    SELECT number, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM found GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN summed USING (number)
WHERE NOT is_item
