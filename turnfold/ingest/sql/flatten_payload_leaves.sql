-- uses: line_nodes
SELECT
    line_id,
    replace(replace(substr(place, length('$.jsonPayload.') + 1), '"', ''), 'jsonPayload.', '') AS path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS kind,
    value
FROM line_nodes
WHERE starts_with(place, '$.jsonPayload.') AND type <> 'OBJECT' AND NOT regexp_matches(place, '\[\d+\]')
