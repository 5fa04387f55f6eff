WITH lasting AS (
    SELECT origin, cmd, min(first_yr) AS discovery_yr FROM export_spells WHERE years >= 3
    GROUP BY ALL
)
SELECT origin, cmd, discovery_yr, discovery_yr + 2 AS confirmed_yr,
       sum(if(first_yr < discovery_yr, years, 0))::INT AS earlier_export_years
FROM lasting JOIN export_spells USING (origin, cmd)
WHERE first_yr <= discovery_yr GROUP BY ALL HAVING max(gap_before) >= 3
