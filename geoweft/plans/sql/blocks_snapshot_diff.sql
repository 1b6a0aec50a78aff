WITH dd AS (SELECT DISTINCT snapshot_date FROM ip_blocks ORDER BY snapshot_date DESC LIMIT 2),
a_d AS (SELECT min(snapshot_date) AS d FROM dd), b_d AS (SELECT max(snapshot_date) AS d FROM dd),
p AS (
  SELECT snapshot_date, ord, geoname_id, latitude, longitude, accuracy_radius,
         coalesce(try_cast(nullif(split_part(network, '/', 2), '') AS INTEGER), 32) AS len,
         list_reduce(list_transform(string_split(split_part(network, '/', 1), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) AS a
  FROM ip_blocks WHERE regexp_full_match(network, '{quad}(/(3[0-2]|[12]?[0-9]))?')
), r AS (
  SELECT *, a - a % (1::BIGINT << (32 - len)) AS lo FROM p
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, a - a % (1::BIGINT << (32 - len)), len ORDER BY ord) = 1
), ra AS (SELECT r.* FROM r, a_d WHERE snapshot_date = a_d.d), rb AS (SELECT r.* FROM r, b_d WHERE snapshot_date = b_d.d)
SELECT concat(lo >> 24, '.', (lo >> 16) & 255, '.', (lo >> 8) & 255, '.', lo & 255, '/', len) AS network, change,
       geoname_id_a, geoname_id_b, latitude_a, latitude_b, longitude_a, longitude_b FROM (
  SELECT coalesce(ra.lo, rb.lo) AS lo, coalesce(ra.len, rb.len) AS len,
         CASE WHEN ra.ord IS NULL THEN 'added' WHEN rb.ord IS NULL THEN 'removed'
              WHEN ra.geoname_id IS DISTINCT FROM rb.geoname_id OR ra.latitude IS DISTINCT FROM rb.latitude
                OR ra.longitude IS DISTINCT FROM rb.longitude OR ra.accuracy_radius IS DISTINCT FROM rb.accuracy_radius
              THEN 'changed' END AS change,
         ra.geoname_id AS geoname_id_a, rb.geoname_id AS geoname_id_b, ra.latitude AS latitude_a, rb.latitude AS latitude_b,
         ra.longitude AS longitude_a, rb.longitude AS longitude_b
  FROM ra FULL JOIN rb ON ra.lo = rb.lo AND ra.len = rb.len)
WHERE change IS NOT NULL
