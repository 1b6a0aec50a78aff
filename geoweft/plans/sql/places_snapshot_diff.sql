WITH pl AS (SELECT * FROM geo_places WHERE locale_code = 'de' AND geoname_id IS NOT NULL),
dd AS (SELECT DISTINCT snapshot_date FROM pl ORDER BY snapshot_date DESC LIMIT 2),
r AS (SELECT * FROM pl QUALIFY row_number() OVER (PARTITION BY snapshot_date, geoname_id ORDER BY ord) = 1),
ra AS (SELECT * FROM r WHERE snapshot_date = (SELECT min(snapshot_date) FROM dd)),
rb AS (SELECT * FROM r WHERE snapshot_date = (SELECT max(snapshot_date) FROM dd))
SELECT * FROM (
  SELECT coalesce(ra.geoname_id, rb.geoname_id) AS geoname_id,
         CASE WHEN ra.ord IS NULL THEN 'added' WHEN rb.ord IS NULL THEN 'removed'
              WHEN ra.continent_name IS DISTINCT FROM rb.continent_name OR ra.country_name IS DISTINCT FROM rb.country_name
                OR ra.subdivision_1_name IS DISTINCT FROM rb.subdivision_1_name OR ra.city_name IS DISTINCT FROM rb.city_name
              THEN 'changed' END AS change,
         ra.city_name AS city_name_a, rb.city_name AS city_name_b
  FROM ra FULL JOIN rb ON ra.geoname_id = rb.geoname_id)
WHERE change IS NOT NULL
