SELECT yr, origin, cmd, value::BIGINT AS trade_value,
       (value / origin_total) / (product_total / world_total) AS rca
FROM yearly_advantage
