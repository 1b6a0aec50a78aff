WITH d AS (
  SELECT max(snapshot_date) AS d FROM (SELECT DISTINCT snapshot_date FROM ip_blocks)
  JOIN (SELECT DISTINCT snapshot_date FROM geo_places WHERE locale_code = 'de') USING (snapshot_date)
), c AS (
  SELECT geoname_id AS id, arg_min(struct_pack(iso := country_iso_code), ord).iso AS iso FROM geo_places, d
  WHERE snapshot_date = d.d AND locale_code = 'de' GROUP BY geoname_id
)
SELECT a.country_iso_code AS located_country, c.iso AS registered_country,
       count(DISTINCT a.request_id) AS requests, count(DISTINCT a.address) AS addresses,
       count(DISTINCT a.request_id) FILTER (WHERE b.is_anonymous_proxy = 1) AS proxy_requests
FROM ({answers}) a
JOIN ip_blocks b ON b.ord = a.block_ord
JOIN c ON c.id = b.registered_country_geoname_id AND c.id <> 0
WHERE a.status = 'found' AND a.country_iso_code <> c.iso
GROUP BY 1, 2
