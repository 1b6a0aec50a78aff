SELECT request_id, ip, address, block_ord, geoname_id FROM ({answers})
