SELECT w.measure, origin, destination, o.node_id AS source_id, d.node_id AS target_id, weight
FROM neighbour_weights w
JOIN network_nodes o ON o.measure = w.measure AND o.code = origin
JOIN network_nodes d ON d.measure = w.measure AND d.code = destination
WHERE end_yr = (SELECT max(yr) FROM trade_flows) AND NOT o.isolated
  AND if(w.measure = 'distance', round(weight, 9) < 1000, place = 1 OR round(weight, 9) >
         CASE w.measure WHEN 'rca' THEN 0.4 WHEN 'imports' THEN 0.85 WHEN 'intensity' THEN 0.035
                        ELSE 0.925 END)
