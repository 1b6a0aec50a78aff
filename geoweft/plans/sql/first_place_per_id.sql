SELECT snapshot_date, locale_code, geoname_id, ord AS place_ord, continent_name, country_name, subdivision_1_name, city_name
FROM geo_places WHERE geoname_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, locale_code, geoname_id ORDER BY ord) = 1
