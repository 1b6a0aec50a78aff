SELECT day, CAST(rank AS INTEGER) AS rank, country_name, city_name, requests FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY requests DESC) AS rank FROM (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, country_name, city_name,
           count(DISTINCT request_id) AS requests
    FROM ({answers}) WHERE status = 'found' AND city_name IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
