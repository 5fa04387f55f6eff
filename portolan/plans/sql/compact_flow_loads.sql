SELECT load_id, origin, yr, count(*) AS flows, sum(trade_value)::BIGINT AS trade_value
FROM (
    SELECT 'adopted' AS load_id, origin, yr, trade_value FROM trade_flows
    UNION ALL
    SELECT if(reported_by = 'Import', 'importers', 'exporters'), origin, yr, trade_value
    FROM mirror_flows SEMI JOIN load_trade_flows USING (origin, destination, cmd, yr)
)
GROUP BY ALL
