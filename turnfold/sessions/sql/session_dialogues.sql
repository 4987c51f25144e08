-- uses: distinct_turns
SELECT
    load_date,
    sessionid,
    ((seq - 1) // 200 + 1)::INT AS page,
    count(*)::INT AS turns,
    string_agg(concat('user_say: ', inputTranscript, ', bot_say: ', final_response), chr(10) ORDER BY seq) AS dialogue
FROM distinct_turns
GROUP BY ALL
