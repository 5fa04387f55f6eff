SELECT measure, code, min(other_code) AS component, count(*) AS component_size,
       count(*) FILTER (hops = 1) AS degree
FROM network_hop_distances GROUP BY ALL
