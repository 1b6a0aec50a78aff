SELECT ip, address, address IS NOT NULL AS valid FROM (
  SELECT ip, CASE WHEN regexp_full_match(ip, '((?i)::ffff:)?{quad}') THEN
    list_reduce(list_transform(string_split(regexp_replace(ip, '^(?i)::ffff:', ''), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b)
  END AS address
  FROM (SELECT DISTINCT ip FROM ip_lookups))
