SELECT country_name, count(DISTINCT address) AS addresses FROM ({answers}) WHERE status = 'found' GROUP BY ALL
