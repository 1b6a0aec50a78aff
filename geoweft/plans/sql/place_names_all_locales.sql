WITH f AS (
  SELECT * FROM geo_places WHERE geoname_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, locale_code, geoname_id ORDER BY ord) = 1
), de AS (SELECT * FROM f WHERE locale_code = 'de'), en AS (SELECT * FROM f WHERE locale_code = 'en')
SELECT coalesce(de.snapshot_date, en.snapshot_date) AS snapshot_date, coalesce(de.geoname_id, en.geoname_id) AS geoname_id,
       de.country_name AS country_name_de, en.country_name AS country_name_en,
       de.city_name AS city_name_de, en.city_name AS city_name_en
FROM de FULL JOIN en ON de.snapshot_date = en.snapshot_date AND de.geoname_id = en.geoname_id
