-- Each document's counts and whether it breaks the fixed quality rules.
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, text FROM documents)
), windows AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeated AS (
    SELECT doc, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc, run) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc)
