SELECT line_id, 'events_valid' AS target_table, * EXCLUDE (line_id) FROM (${validate_events})
UNION ALL BY NAME
SELECT 'events_invalid' AS target_table, * FROM (${quarantine_events})
