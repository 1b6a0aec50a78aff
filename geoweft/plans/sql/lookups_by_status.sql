SELECT status, count(*) AS rows, count(DISTINCT request_id) AS requests FROM ({answers}) GROUP BY status
