-- uses: intent_paths
SELECT
    from_intent,
    to_intent,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_intent) AS probability
FROM (SELECT unnest([NULL] || intents) AS from_intent, unnest(intents || [NULL]) AS to_intent FROM intent_paths)
GROUP BY from_intent, to_intent
