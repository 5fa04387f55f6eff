SELECT code_level, floor(cmd / unit)::BIGINT AS code, origin, destination, yr,
       sum(trade_value)::BIGINT AS trade_value, count(DISTINCT cmd) AS products
FROM (SELECT *, unnest([4, 2]) AS code_level, unnest([100, 10000]) AS unit FROM trade_flows)
WHERE trade_value > 0 GROUP BY ALL
