WITH f AS (SELECT * FROM ({answers}) WHERE status = 'found'),
t AS (SELECT channel, count(DISTINCT request_id) AS total FROM f GROUP BY ALL)
SELECT f.channel, continent_name, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) / any_value(t.total) AS share
FROM f JOIN t ON f.channel IS NOT DISTINCT FROM t.channel GROUP BY f.channel, continent_name
