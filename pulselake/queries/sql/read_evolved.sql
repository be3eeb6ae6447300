SELECT * REPLACE (
    coalesce(region, 'unknown') AS region,
    coalesce(attempt, 1) AS attempt,
    coalesce(tags, []) AS tags
)
FROM (FROM event_history UNION ALL BY NAME FROM events_extended)
