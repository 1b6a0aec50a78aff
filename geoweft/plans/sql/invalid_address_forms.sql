WITH k AS (
  SELECT ip, CASE
    WHEN ip IS NULL THEN 'null'
    WHEN regexp_full_match(ip, '((?i)::ffff:)?{quad}') THEN NULL
    WHEN trim(ip, E' \t\n\r\x0B\x0C') = '' THEN 'blank'
    WHEN regexp_full_match(trim(ip, E' \t\n\r\x0B\x0C'), '((?i)::ffff:)?{quad}') THEN 'padded'
    WHEN contains(ip, '/') THEN 'with_prefix'
    WHEN contains(ip, ':') THEN 'ipv6'
    ELSE 'other' END AS kind
  FROM ip_lookups
)
SELECT kind, count(*) AS rows, count(DISTINCT coalesce(ip, '<null>')) AS texts FROM k WHERE kind IS NOT NULL GROUP BY ALL
