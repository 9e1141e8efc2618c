SELECT ip_address, category_id, unix_time, event_type, is_bot FROM stored_events
