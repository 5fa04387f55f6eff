SELECT end_yr, measure, origin, list(destination ORDER BY place) AS neighbours
FROM neighbour_weights GROUP BY ALL
