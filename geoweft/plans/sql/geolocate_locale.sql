SELECT request_id, status, continent_name, country_name, subdivision_1_name, city_name FROM ({answers_en})
