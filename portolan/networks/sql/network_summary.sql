WITH sizes AS (
    SELECT measure, count(*) AS nodes, count(*) FILTER (isolated) AS isolated_nodes
    FROM network_nodes GROUP BY ALL
)
SELECT measure, nodes, isolated_nodes, count(origin) AS links,
       count(*) FILTER (origin <> destination) / nullif(nodes * (nodes - 1), 0) AS density
FROM sizes LEFT JOIN network_links USING (measure) GROUP BY measure, nodes, isolated_nodes
