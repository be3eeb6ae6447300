SELECT
    line_id,
    outcome,
    if(outcome = 'object', coalesce(list(key ORDER BY key) FILTER (key IS NOT NULL), []), NULL)
        AS field_names
FROM (${decoded_lines}) LEFT JOIN (${json_entries}) USING (line_id)
GROUP BY line_id, outcome
