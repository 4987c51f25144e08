-- Every value in the lines that are a JSON object, under its path from the root.
SELECT line_id, file_name, node.fullkey AS place, node.type, node.value ->> '$' AS value
FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json(json_text) END AS document FROM log_lines) AS line,
    json_tree(line.document) AS node
WHERE json_type(document) = 'OBJECT'
