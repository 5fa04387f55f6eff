-- Revealed comparative advantage with the totals behind it.
WITH totals AS (
    SELECT end_yr, country AS origin, item AS cmd, trade_value,
           sum(trade_value) OVER (PARTITION BY end_yr, country) AS origin_total,
           sum(trade_value) OVER (PARTITION BY end_yr, item) AS product_total,
           sum(trade_value) OVER (PARTITION BY end_yr) AS world_total
    FROM flow_totals WHERE grain = 'exports_by_product'
)
SELECT *, (trade_value / origin_total) / (product_total / world_total) AS rca,
       trade_value * world_total >= origin_total * product_total AS has_advantage
FROM totals
