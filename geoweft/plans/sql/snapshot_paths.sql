SELECT dataset, snapshot_date, strftime(snapshot_date, '%Y') AS year, strftime(snapshot_date, '%m') AS month,
       strftime(snapshot_date, '%d') AS day,
       concat(dataset, '/', strftime(snapshot_date, '%Y'), '/', strftime(snapshot_date, '%m'), '/', strftime(snapshot_date, '%d')) AS path
FROM (SELECT DISTINCT 'ipv4' AS dataset, snapshot_date FROM ip_blocks
      UNION ALL SELECT DISTINCT 'data', snapshot_date FROM geo_places)
