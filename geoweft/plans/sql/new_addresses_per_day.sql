WITH v AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         list_reduce(list_transform(string_split(regexp_replace(ip, '^(?i)::ffff:', ''), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS address
  FROM ip_lookups WHERE regexp_full_match(ip, '((?i)::ffff:)?{quad}')
), f AS (SELECT address, min(day) AS day FROM v GROUP BY ALL)
SELECT day, count(DISTINCT address) AS addresses,
       (SELECT count(*) FROM f WHERE f.day = v.day) AS new_addresses
FROM v GROUP BY day
