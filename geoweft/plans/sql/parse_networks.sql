WITH b AS (
  SELECT ord, network,
         CASE WHEN regexp_full_match(network, '{quad}(/(3[0-2]|[12]?[0-9]))?') THEN
           coalesce(try_cast(nullif(split_part(network, '/', 2), '') AS INTEGER), 32) END AS prefix_len,
         CASE WHEN regexp_full_match(network, '{quad}(/(3[0-2]|[12]?[0-9]))?') THEN
           list_reduce(list_transform(string_split(split_part(network, '/', 1), '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS a
  FROM ip_blocks
)
SELECT ord, network, prefix_len, a - a % (1::BIGINT << (32 - prefix_len)) AS range_lo,
       a - a % (1::BIGINT << (32 - prefix_len)) + (1::BIGINT << (32 - prefix_len)) - 1 AS range_hi,
       a <> a - a % (1::BIGINT << (32 - prefix_len)) AS host_bits_set
FROM b
