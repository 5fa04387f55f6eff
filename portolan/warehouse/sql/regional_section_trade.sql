WITH named AS (
    SELECT yr, coalesce(o.world_region, 'unknown') AS origin_region,
           coalesce(d.world_region, 'unknown') AS destination_region,
           coalesce(name_1dg, 'unknown') AS own_section, trade_value,
           sum(trade_value) OVER (PARTITION BY yr) AS world_value
    FROM trade_flows
    LEFT JOIN country_dimension o ON o.code = origin
    LEFT JOIN country_dimension d ON d.code = destination
    LEFT JOIN product_dimension p ON p.code = cmd
    WHERE trade_value > 0
)
SELECT yr, origin_region, destination_region, coalesce(own_section, 'all') AS section,
       sum(trade_value)::BIGINT AS trade_value, count(*) AS flows,
       sum(trade_value) / max(world_value) AS world_share
FROM named GROUP BY yr, origin_region, destination_region, ROLLUP (own_section)
