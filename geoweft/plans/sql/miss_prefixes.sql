SELECT concat(p >> 24, '.', (p >> 16) & 255, '.', (p >> 8) & 255, '.0/24') AS prefix, lookups, addresses FROM (
  SELECT address - address % 256 AS p, count(*) AS lookups, count(DISTINCT address) AS addresses
  FROM ({answers}) WHERE status = 'no_block' GROUP BY ALL)
