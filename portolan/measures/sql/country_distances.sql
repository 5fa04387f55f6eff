WITH places AS (
    SELECT DISTINCT end_yr, code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM period_flows JOIN country_dimension ON code = origin
)
SELECT end_yr, a.code AS origin, b.code AS destination,
       coalesce(2 * 6378.1 * asin(sqrt(
           sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
       )), 40000) AS km
FROM places a JOIN places b USING (end_yr)
