-- uses: complete_events
SELECT ip, sent AS unix_time, epoch_us(arrival_time) // 1000 AS arrival_millis FROM complete_events
