SELECT 'events_v1' AS source_table, * FROM (${upgraded_events})
UNION ALL
SELECT 'event_history', * FROM event_history
UNION ALL
SELECT 'events_extended', * EXCLUDE (region, attempt, client, tags) FROM events_extended
