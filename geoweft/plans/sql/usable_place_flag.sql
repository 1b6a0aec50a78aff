SELECT ord, geoname_id, coalesce(geoname_id, 0) <> 0 AS usable FROM ip_blocks
