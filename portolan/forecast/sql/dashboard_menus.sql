SELECT 'country' AS menu, ctry_name AS entry,
       row_number() OVER (ORDER BY ctry_name) - 1 AS list_index,
       min(origin) AS code, count(DISTINCT origin) AS codes
FROM published_forecasts WHERE ctry_name IS NOT NULL GROUP BY ctry_name
UNION ALL
SELECT 'product', cmd_name, row_number() OVER (ORDER BY cmd_name) - 1, min(cmd)::TEXT,
       count(DISTINCT cmd)
FROM published_forecasts WHERE cmd_name IS NOT NULL GROUP BY cmd_name
