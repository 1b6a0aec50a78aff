WITH d AS (
  SELECT max(snapshot_date) AS d FROM (SELECT DISTINCT snapshot_date FROM ip_blocks)
  JOIN (SELECT DISTINCT snapshot_date FROM geo_places WHERE locale_code = 'de') USING (snapshot_date)
)
SELECT geoname_id, continent_name, country_name, subdivision_1_name, city_name FROM geo_places, d
WHERE snapshot_date = d.d AND locale_code = 'de'
