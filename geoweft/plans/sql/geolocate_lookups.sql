SELECT request_id, ip, block_ord, status, continent_name, country_name, subdivision_1_name, city_name FROM ({answers})
