WITH p AS (
  SELECT *, min(ord) OVER (PARTITION BY snapshot_date, locale_code, geoname_id) AS first_ord FROM geo_places
), r AS (
  SELECT ord, snapshot_date, locale_code, geoname_id, 'geoname_missing' AS reason FROM p WHERE geoname_id IS NULL
  UNION ALL SELECT ord, snapshot_date, locale_code, geoname_id, 'duplicate_id' FROM p WHERE geoname_id IS NOT NULL AND ord > first_ord
  UNION ALL SELECT ord, snapshot_date, locale_code, geoname_id, 'blank_name' FROM p
  WHERE regexp_full_match(continent_name, '\s*') OR regexp_full_match(country_name, '\s*')
     OR regexp_full_match(subdivision_1_name, '\s*') OR regexp_full_match(city_name, '\s*')
)
SELECT * FROM r
