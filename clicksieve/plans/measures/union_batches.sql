-- uses: held_events
SELECT ip, event_time, category_id, event_type, batch_time, carried FROM held_events
