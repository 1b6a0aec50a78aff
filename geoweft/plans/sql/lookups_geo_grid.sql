SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(DISTINCT request_id) AS requests
FROM ({answers}) WHERE block_ord IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
