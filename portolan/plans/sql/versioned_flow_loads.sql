SELECT version_no::INT AS version_no, origin, yr, count(*) AS flows,
    sum(trade_value)::BIGINT AS trade_value, count(*) FILTER (load_no > 0) AS loaded_flows
FROM (
    SELECT 0 AS load_no, origin, yr, trade_value FROM trade_flows
    UNION ALL
    SELECT (yr - 1996) // 5 + 1, origin, yr, trade_value FROM load_trade_flows
), range(6) AS versions(version_no)
WHERE load_no <= version_no AND NOT (version_no = 5 AND load_no = 2)
GROUP BY ALL
