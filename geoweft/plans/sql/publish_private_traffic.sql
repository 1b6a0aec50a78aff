-- Each level groups what the finer ones did not publish.
WITH f AS MATERIALIZED (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, request_id, address,
         continent_name AS a, country_name AS b, subdivision_1_name AS c, city_name AS d
  FROM ({answers}) WHERE status = 'found'
), f4 AS (
  SELECT *, (SELECT count(DISTINCT address) FROM f g WHERE (g.day, g.a, g.b, g.c, g.d) IS NOT DISTINCT FROM (f.day, f.a, f.b, f.c, f.d)) AS n FROM f
), r3 AS MATERIALIZED (SELECT * EXCLUDE (n) FROM f4 WHERE n < 5
), f3 AS (
  SELECT *, (SELECT count(DISTINCT address) FROM r3 g WHERE (g.day, g.a, g.b, g.c) IS NOT DISTINCT FROM (r3.day, r3.a, r3.b, r3.c)) AS n FROM r3
), r2 AS MATERIALIZED (SELECT * EXCLUDE (n) FROM f3 WHERE n < 5
), f2 AS (
  SELECT *, (SELECT count(DISTINCT address) FROM r2 g WHERE (g.day, g.a, g.b) IS NOT DISTINCT FROM (r2.day, r2.a, r2.b)) AS n FROM r2
), r1 AS MATERIALIZED (SELECT * EXCLUDE (n) FROM f2 WHERE n < 5
), f1 AS (
  SELECT *, (SELECT count(DISTINCT address) FROM r1 g WHERE (g.day, g.a) IS NOT DISTINCT FROM (r1.day, r1.a)) AS n FROM r1
), published AS (
  SELECT 'city' AS level, day, a, b, c, d, request_id, address FROM f4 WHERE n >= 5
  UNION ALL SELECT 'subdivision', day, a, b, c, NULL, request_id, address FROM f3 WHERE n >= 5
  UNION ALL SELECT 'country', day, a, b, NULL, NULL, request_id, address FROM f2 WHERE n >= 5
  UNION ALL SELECT 'continent', day, a, NULL, NULL, NULL, request_id, address FROM f1 WHERE n >= 5
)
SELECT day, level, a AS continent_name, b AS country_name, c AS subdivision_1_name, d AS city_name,
       count(DISTINCT request_id) AS requests, count(DISTINCT address) AS addresses
FROM published GROUP BY ALL
