-- The delivered entries in which the user said something, with that in lower case and with single spaces.
-- uses: delivered_entries
SELECT *, trim(regexp_replace(lower(inputTranscript), '[[:space:]]+', ' ', 'g'), ' ') AS phrase
FROM delivered_entries
WHERE phrase <> ''
