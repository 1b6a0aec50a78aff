SELECT request_id, status, block_ord, network, geoname_id, latitude, longitude, accuracy_radius, city_name FROM ({answers})
