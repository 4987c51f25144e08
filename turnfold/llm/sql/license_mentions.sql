-- Where each document names one of the four commonest licences.
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents)
), runs AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
), found AS (
    SELECT doc, place, CASE
        WHEN run = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN run[:2] = ['apache', 'license'] THEN 'apache'
        WHEN run[:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN run[:2] = ['mit', 'license'] THEN 'mit'
    END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc)
GROUP BY doc, doc_id, n_words
