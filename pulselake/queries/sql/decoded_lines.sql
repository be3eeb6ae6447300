-- Each line with its outcome. DuckDB also accepts trailing commas, NaN and Infinity.
SELECT
    *,
    CASE
        WHEN NOT json_valid(raw) THEN 'malformed'
        WHEN regexp_matches(
            regexp_replace(raw, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN 'malformed'
        WHEN regexp_matches(raw, '^\s*\{') THEN 'object'
        ELSE 'not_object'
    END AS outcome
FROM event_lines
