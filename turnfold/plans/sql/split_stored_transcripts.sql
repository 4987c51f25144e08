-- uses: compact_target
WITH pieces AS (
    SELECT load_date, sessionid, unnest(parts) AS piece, (generate_subscripts(parts, 1) - 1)::INTEGER AS position
    FROM (SELECT *, string_split(respuesta, ', user_say: ') AS parts FROM compact_target)
)
SELECT load_date, sessionid, position, split_part(piece, ', bot_say: ', 1) AS user_text,
    if(piece = user_text, NULL, substr(piece, length(user_text || ', bot_say: ') + 1)) AS bot_text
FROM pieces
WHERE position > 0 OR piece != ''
