WITH pairs (measure, code, other_code) AS (
    SELECT measure, origin, destination FROM network_links
    UNION SELECT measure, destination, origin FROM network_links
    UNION SELECT measure, code, code FROM network_nodes
)
SELECT pairs.*, regexp_replace(lower(own.ctry_name), '[\s\pZ]', '', 'g') AS search_key,
       other.ctry_name AS other_name
FROM pairs
JOIN network_nodes own USING (measure, code)
JOIN network_nodes other ON other.measure = pairs.measure AND other.code = other_code
