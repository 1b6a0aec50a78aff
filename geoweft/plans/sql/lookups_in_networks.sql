SELECT request_id, ip,
       coalesce(address BETWEEN 167772160 AND 184549375      -- 10.0.0.0/8
             OR address BETWEEN 2886729728 AND 2887778303    -- 172.16.0.0/12
             OR address BETWEEN 3232235520 AND 3232301055,   -- 192.168.0.0/16
                false) AS inside
FROM ({answers})
