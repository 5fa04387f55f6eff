WITH countries AS (
    SELECT end_yr, country, max(country) FILTER (grain = 'exports_by_partner') AS market
    FROM flow_totals GROUP BY ALL
)
SELECT end_yr, country, item AS cmd,
       trade_value / sum(trade_value) OVER (PARTITION BY end_yr, market) AS share
FROM countries
LEFT JOIN (FROM flow_totals WHERE grain = 'imports_by_product') USING (end_yr, country)
