SELECT end_yr, country, item AS partner,
       trade_value / sum(trade_value) OVER (PARTITION BY end_yr, country) AS share
FROM (SELECT DISTINCT end_yr, country FROM flow_totals)
LEFT JOIN (FROM flow_totals WHERE grain = 'imports_by_partner') USING (end_yr, country)
