-- Every positive flow once for each three-year period that holds it.
SELECT end_yr::INT AS end_yr, trade_flows.*
FROM (SELECT unnest(generate_series(min(yr) + 2, max(yr))) AS end_yr FROM trade_flows)
JOIN trade_flows ON yr BETWEEN end_yr - 2 AND end_yr
WHERE trade_value > 0
