WITH candidates AS (
    SELECT origin, cmd, yr + 2 AS yr, new_export FROM new_export_labels
    WHERE yr > (SELECT min(yr) + 3 FROM trade_flows)
    UNION ALL SELECT origin, cmd, yr + 3, NULL FROM new_export_labels
    WHERE yr = (SELECT max(yr) - 2 FROM trade_flows) AND new_export = 0
)
SELECT yr, count(*) AS row_count, count(*) FILTER (new_export = 1) AS positives,
       count(*) - count(new_export) AS unlabelled,
       if(yr <= (SELECT min(yr) + 10 FROM trade_flows), 1, 2) AS written_by
FROM candidates c
SEMI JOIN rca_by_period o ON o.end_yr = yr - 1 AND o.origin = c.origin
SEMI JOIN rca_by_period p ON p.end_yr = yr - 1 AND p.cmd = c.cmd
GROUP BY yr
