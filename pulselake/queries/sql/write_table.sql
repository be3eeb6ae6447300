SELECT *, event_ts::DATE AS event_date FROM stored_events
