SELECT request_id, event_time, ingest_time, ip, channel, user_agent FROM ip_lookups
QUALIFY row_number() OVER (PARTITION BY request_id
  ORDER BY ingest_time NULLS FIRST, event_time NULLS FIRST, ip NULLS FIRST, channel NULLS FIRST, user_agent NULLS FIRST) = 1
