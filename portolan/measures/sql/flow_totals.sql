SELECT end_yr, grain, country, item, sum(trade_value)::BIGINT AS trade_value
FROM (
    SELECT end_yr, trade_value,
           unnest(['exports_by_product', 'exports_by_partner', 'imports_by_product',
                   'imports_by_partner']) AS grain,
           unnest([origin, origin, destination, destination]) AS country,
           unnest([cmd, destination, cmd, origin]) AS item
    FROM period_flows
)
GROUP BY ALL
