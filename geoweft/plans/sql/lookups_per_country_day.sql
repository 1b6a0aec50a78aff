SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, country_name,
       count(DISTINCT request_id) AS requests, count(DISTINCT address) AS addresses
FROM ({answers}) WHERE status = 'found' GROUP BY ALL
