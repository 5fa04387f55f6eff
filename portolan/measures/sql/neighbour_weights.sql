-- Every pair's weight under the six measures, and the destination's place in the origin's list.
WITH weights (measure, end_yr, origin, destination, weight) AS (
    FROM country_similarities
    UNION ALL SELECT 'distance', * FROM country_distances
    UNION ALL SELECT 'intensity', end_yr, origin, destination, coalesce(intensity, 0)
    FROM similarity_imports LEFT JOIN trade_intensity USING (end_yr, origin, destination)
)
SELECT *, row_number() OVER (
    PARTITION BY measure, end_yr, origin
    ORDER BY if(measure = 'distance', 1, -1) * round(weight, 9), destination
) AS place
FROM weights
