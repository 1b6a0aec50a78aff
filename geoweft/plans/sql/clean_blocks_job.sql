WITH d AS (
  SELECT max(snapshot_date) AS d FROM (SELECT DISTINCT snapshot_date FROM ip_blocks)
  JOIN (SELECT DISTINCT snapshot_date FROM geo_places WHERE locale_code = 'de') USING (snapshot_date)
)
SELECT network, geoname_id, latitude, longitude FROM ip_blocks, d WHERE snapshot_date = d.d
