WITH v AS (
  SELECT list_reduce(list_transform(string_split(regexp_replace(ip, '^(?i)::ffff:', ''), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS address
  FROM ip_lookups WHERE regexp_full_match(ip, '((?i)::ffff:)?{quad}')
), c AS (SELECT address, count(*) AS lookups FROM v GROUP BY ALL), t AS (SELECT count(*) AS n FROM v)
SELECT address, concat(address >> 24, '.', (address >> 16) & 255, '.', (address >> 8) & 255, '.', address & 255) AS ip,
       lookups, lookups / n AS share
FROM c, t WHERE lookups >= 0.01 * n
