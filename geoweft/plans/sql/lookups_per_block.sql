SELECT block_ord, count(*) AS lookups, count(DISTINCT request_id) AS requests, count(DISTINCT address) AS addresses
FROM ({answers}) WHERE block_ord IS NOT NULL GROUP BY ALL
