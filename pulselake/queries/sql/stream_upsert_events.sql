SELECT * FROM (${deduplicate_events})
JOIN (SELECT event_id, count(*) AS copy_count FROM event_history GROUP BY ALL) USING (event_id)
