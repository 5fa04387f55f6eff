WITH RECURSIVE walks AS (
    SELECT measure, code, code AS other_code, 0 AS hops FROM network_nodes
    UNION
    SELECT w.measure, w.code, step.other_code, hops + 1
    FROM walks w JOIN network_one_hop step ON step.measure = w.measure AND step.code = w.other_code
    WHERE hops < (SELECT max(node_id) FROM network_nodes)
)
SELECT measure, code, other_code, min(hops) AS hops FROM walks GROUP BY ALL
