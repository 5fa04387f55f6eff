-- Each year's exports per origin and product, with the totals that advantage is made of.
WITH totals AS (
    SELECT yr, origin, cmd, sum(trade_value) AS value, max(trade_value) AS largest_flow,
           sum(value) OVER (PARTITION BY yr, origin) AS origin_total,
           sum(value) OVER (PARTITION BY yr, cmd) AS product_total,
           sum(value) OVER (PARTITION BY yr) AS world_total
    FROM trade_flows WHERE trade_value > 0 GROUP BY yr, origin, cmd
)
SELECT *, value * world_total >= origin_total * product_total AS has_advantage FROM totals
