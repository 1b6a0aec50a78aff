SELECT snapshot_date, prefix_len, count(*) AS blocks,
       sum(CASE WHEN prefix_len IS NOT NULL THEN 1::BIGINT << (32 - prefix_len) END) AS addresses
FROM (SELECT snapshot_date,
             CASE WHEN regexp_full_match(network, '{quad}(/(3[0-2]|[12]?[0-9]))?') THEN
               coalesce(try_cast(nullif(split_part(network, '/', 2), '') AS INTEGER), 32) END AS prefix_len
      FROM ip_blocks)
GROUP BY ALL
