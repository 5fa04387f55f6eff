WITH pairs AS (
    SELECT end_yr, country AS origin, item AS destination,
           coalesce(sum(trade_value) FILTER (grain = 'exports_by_partner'), 0) AS sold,
           coalesce(sum(trade_value) FILTER (grain = 'imports_by_partner'), 0) AS bought
    FROM flow_totals WHERE grain LIKE '%partner' GROUP BY ALL
), countries AS (
    SELECT end_yr, origin AS code, sum(sold) AS exports,
           sum(if(bought > 0, sold, 0)) AS to_suppliers
    FROM pairs GROUP BY ALL
), periods AS (SELECT end_yr, sum(if(bought = 0, sold, 0)) AS one_way FROM pairs GROUP BY ALL)
SELECT p.end_yr, origin, destination,
       (sold + bought) / if(sold > 0, o.exports + d.to_suppliers, one_way) AS intensity
FROM pairs p
JOIN periods USING (end_yr)
JOIN countries o ON o.end_yr = p.end_yr AND o.code = origin
JOIN countries d ON d.end_yr = p.end_yr AND d.code = destination
