WITH holders AS (
    SELECT end_yr, cmd, list(origin) AS holders FROM period_advantage WHERE has_advantage
    GROUP BY ALL
), cases AS (
    SELECT measure, new_export,
           [c FOR c IN neighbours IF c <> l.origin][:4] AS nearest,
           len(list_intersect(nearest, coalesce(holders, [])))::INT AS strong_neighbours,
           avg(new_export) OVER (PARTITION BY measure) AS overall
    FROM new_export_labels l
    JOIN ranked_neighbours n ON n.origin = l.origin AND n.end_yr = yr - 1
    LEFT JOIN holders h ON h.cmd = l.cmd AND h.end_yr = yr - 1
)
SELECT measure, strong_neighbours, count(*) AS candidates, sum(new_export)::BIGINT AS discoveries,
       avg(new_export) AS rate, avg(new_export) / nullif(max(overall), 0) AS lift
FROM cases GROUP BY ALL
