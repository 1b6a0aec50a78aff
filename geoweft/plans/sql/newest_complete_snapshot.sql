WITH d AS (
  SELECT max(snapshot_date) AS snapshot_date
  FROM (SELECT DISTINCT snapshot_date FROM ip_blocks)
  JOIN (SELECT DISTINCT snapshot_date FROM geo_places WHERE locale_code = 'de') USING (snapshot_date)
)
SELECT d.snapshot_date,
       (SELECT count(*) FROM ip_blocks b WHERE b.snapshot_date = d.snapshot_date) AS block_rows,
       (SELECT count(*) FROM geo_places p WHERE p.snapshot_date = d.snapshot_date AND p.locale_code = 'de') AS place_rows
FROM d WHERE d.snapshot_date IS NOT NULL
