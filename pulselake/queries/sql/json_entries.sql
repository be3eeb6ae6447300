-- The last value under each top-level key of each object.
SELECT
    line_id,
    entry.key,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    entry.value ->> '$' AS text
FROM (${decoded_lines}), json_each(if(outcome = 'object', raw, '{}')) AS entry
QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
