SELECT request_id, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM ip_lookups WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000
