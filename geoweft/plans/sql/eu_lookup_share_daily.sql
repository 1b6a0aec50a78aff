SELECT day, found, eu, eu / found AS eu_share FROM (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT request_id) AS found,
         count(DISTINCT CASE WHEN is_in_european_union = 1 THEN request_id END) AS eu
  FROM ({answers}) WHERE status = 'found' GROUP BY ALL)
