WITH numbered AS (
    SELECT *, yr - row_number() OVER (PARTITION BY origin, cmd ORDER BY yr) AS run
    FROM (SELECT DISTINCT origin, cmd, yr FROM trade_flows WHERE trade_value > 100)
), spells AS (
    SELECT origin, cmd, min(yr) AS first_yr, max(yr) AS last_yr, count(*)::INT AS years
    FROM numbered GROUP BY origin, cmd, run
)
SELECT *,
       first_yr - coalesce(lag(last_yr) OVER (PARTITION BY origin, cmd ORDER BY first_yr) + 1,
                           (SELECT min(yr) FROM trade_flows)) AS gap_before,
       last_yr = (SELECT max(yr) FROM trade_flows) AS ongoing,
       row_number() OVER (PARTITION BY origin, cmd ORDER BY years DESC, first_yr) = 1 AS longest
FROM spells
