SELECT end_yr, country AS origin, item AS destination, trade_value,
       trade_value / sum(trade_value) OVER (PARTITION BY end_yr, country) AS share
FROM flow_totals WHERE grain = 'exports_by_partner'
