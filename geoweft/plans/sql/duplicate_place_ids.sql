SELECT snapshot_date, locale_code, geoname_id, count(*) AS rows, count(DISTINCT city_name) AS city_names, min(ord) AS first_ord
FROM geo_places WHERE geoname_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
