WITH held AS (SELECT end_yr, origin, cmd FROM period_advantage WHERE has_advantage),
ubiquity AS (SELECT end_yr, cmd, count(*) AS holders FROM held GROUP BY ALL),
proximity AS (
  SELECT a.end_yr, a.cmd, b.cmd AS other, count(*) / greatest(ua.holders, ub.holders) AS value
  FROM held a
  JOIN held b ON (a.end_yr, a.origin) = (b.end_yr, b.origin) AND a.cmd <> b.cmd
  JOIN ubiquity ua ON (ua.end_yr, ua.cmd) = (a.end_yr, a.cmd)
  JOIN ubiquity ub ON (ub.end_yr, ub.cmd) = (b.end_yr, b.cmd)
  GROUP BY a.end_yr, a.cmd, b.cmd, ua.holders, ub.holders
),
whole AS (SELECT end_yr, cmd, sum(value) AS total FROM proximity GROUP BY ALL),
own AS (
  SELECT p.end_yr, h.origin, p.cmd, sum(value) AS part
  FROM proximity p JOIN held h ON (h.end_yr, h.cmd) = (p.end_yr, p.other)
  GROUP BY ALL
)
SELECT end_yr, origin, cmd, held.cmd IS NOT NULL AS held, coalesce(part, 0) / total AS density
FROM (SELECT DISTINCT end_yr, origin FROM period_advantage)
JOIN (SELECT DISTINCT end_yr, cmd FROM period_advantage) USING (end_yr)
LEFT JOIN held USING (end_yr, origin, cmd)
LEFT JOIN own USING (end_yr, origin, cmd)
LEFT JOIN whole USING (end_yr, cmd)
