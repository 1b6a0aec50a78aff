SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, status, count(DISTINCT request_id) AS requests
FROM ({answers}) GROUP BY ALL
