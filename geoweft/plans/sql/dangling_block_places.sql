WITH d AS (
  SELECT max(snapshot_date) AS d FROM (SELECT DISTINCT snapshot_date FROM ip_blocks)
  JOIN (SELECT DISTINCT snapshot_date FROM geo_places WHERE locale_code = 'de') USING (snapshot_date)
)
SELECT ord, network, geoname_id FROM ip_blocks b, d
WHERE b.snapshot_date = d.d AND coalesce(geoname_id, 0) <> 0
  AND NOT EXISTS (SELECT 1 FROM geo_places p WHERE p.snapshot_date = d.d AND p.geoname_id = b.geoname_id)
