-- Every lookup row with its answer under the newest date that has block rows
-- and place rows of the locale: the lowest-ord block whose range holds the
-- address wins, and its id's lowest-ord place row gives the names.
WITH dates AS (
  SELECT max(snapshot_date) AS d
  FROM (SELECT DISTINCT snapshot_date FROM ip_blocks)
  JOIN (SELECT DISTINCT snapshot_date FROM geo_places WHERE locale_code = '{locale}') USING (snapshot_date)
), b AS (
  SELECT ord, geoname_id, network, latitude, longitude, accuracy_radius,
         string_split(split_part(network, '/', 1), '.') AS o,
         coalesce(try_cast(nullif(split_part(network, '/', 2), '') AS INTEGER), 32) AS len
  FROM ip_blocks, dates
  WHERE snapshot_date = d AND regexp_full_match(network, '{quad}(/(3[0-2]|[12]?[0-9]))?')
), r AS (
  SELECT *, a - a % n AS lo, a - a % n + n - 1 AS hi
  FROM (SELECT *, o[1]::BIGINT * 16777216 + o[2]::BIGINT * 65536 + o[3]::BIGINT * 256 + o[4]::BIGINT AS a,
               (1::BIGINT << (32 - len)) AS n
        FROM b)
), p AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '((?i)::ffff:)?{quad}') THEN
              string_split(regexp_replace(ip, '^(?i)::ffff:', ''), '.') END AS o
  FROM ip_lookups
), pa AS (
  SELECT request_id, ip, event_time, ingest_time, channel,
         o[1]::BIGINT * 16777216 + o[2]::BIGINT * 65536 + o[3]::BIGINT * 256 + o[4]::BIGINT AS address
  FROM p
), win AS (
  SELECT x.address, min(r.ord) AS block_ord
  FROM (SELECT DISTINCT address FROM pa WHERE address IS NOT NULL) x
  JOIN r ON x.address BETWEEN r.lo AND r.hi
  GROUP BY x.address
), pl AS (
  SELECT * FROM geo_places, dates
  WHERE snapshot_date = d AND locale_code = '{locale}' AND geoname_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY geoname_id ORDER BY ord) = 1
), ans AS (
  SELECT win.address, win.block_ord, r.network, r.geoname_id, r.latitude, r.longitude, r.accuracy_radius,
         pl.ord AS place_ord, pl.continent_name, pl.country_name, pl.subdivision_1_name, pl.city_name,
         pl.country_iso_code, pl.is_in_european_union
  FROM win JOIN r ON r.ord = win.block_ord
  LEFT JOIN pl ON pl.geoname_id = r.geoname_id AND coalesce(r.geoname_id, 0) <> 0
), s AS (
  SELECT pa.request_id, pa.ip, pa.event_time, pa.ingest_time, pa.channel, pa.address,
         ans.* EXCLUDE (address),
         CASE WHEN pa.address IS NULL THEN 'invalid_ip'
              WHEN ans.block_ord IS NULL THEN 'no_block'
              WHEN coalesce(ans.geoname_id, 0) = 0 THEN 'no_geoname'
              WHEN ans.place_ord IS NULL THEN 'no_location'
              ELSE 'found' END AS status
  FROM pa LEFT JOIN ans ON pa.address = ans.address
)
SELECT request_id, ip, event_time, ingest_time, channel, address, block_ord, network, geoname_id,
       latitude, longitude, accuracy_radius, status, country_iso_code, is_in_european_union,
       CASE status WHEN 'found' THEN continent_name WHEN 'no_location' THEN NULL ELSE 'not found' END AS continent_name,
       CASE status WHEN 'found' THEN country_name WHEN 'no_location' THEN NULL ELSE 'not found' END AS country_name,
       CASE status WHEN 'found' THEN subdivision_1_name WHEN 'no_location' THEN NULL ELSE 'not found' END AS subdivision_1_name,
       CASE status WHEN 'found' THEN city_name WHEN 'no_location' THEN NULL ELSE 'not found' END AS city_name
FROM s
