-- uses: delivered_phrases
SELECT
    configuration_name,
    row_number() OVER (PARTITION BY configuration_name ORDER BY count(DISTINCT row_id) DESC, phrase)::INT AS position,
    phrase,
    count(DISTINCT row_id) AS entries
FROM delivered_phrases
WHERE intent_name = 'FallbackIntent'
GROUP BY configuration_name, phrase
QUALIFY position <= 20
