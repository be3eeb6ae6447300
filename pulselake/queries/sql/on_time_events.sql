SELECT * FROM stored_events
WHERE abs(epoch_us(event_ts) - epoch_us(processed_at)) <= 600000000
