WITH weights AS (
    SELECT *, coalesce(ctry_name, destination::VARCHAR) AS name
    FROM neighbour_weights LEFT JOIN country_dimension ON code = destination
    WHERE end_yr = (SELECT max(yr) FROM trade_flows)
), nodes AS (
    SELECT measure, destination AS code, name, world_region,
           bool_and(weight = 0) OR bool_and(weight = 40000) AS isolated
    FROM weights GROUP BY ALL
), nearest AS (
    SELECT measure, origin AS code, list(name ORDER BY place)[:4] AS names
    FROM weights WHERE origin <> destination GROUP BY ALL
)
SELECT measure, code, (row_number() OVER (PARTITION BY measure ORDER BY code) - 1)::INT AS node_id,
       name AS ctry_name, world_region, isolated,
       CASE WHEN isolated OR names IS NULL THEN 'none'
            WHEN len(names) = 1 THEN names[1]
            ELSE array_to_string(names[:-2], ', ') || ' and ' || names[-1] END || '.' AS neighbours
FROM nodes LEFT JOIN nearest USING (measure, code)
