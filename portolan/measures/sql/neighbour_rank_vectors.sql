WITH latest AS (FROM rca_scaled_ranks WHERE end_yr = (SELECT max(yr) FROM trade_flows))
SELECT measure, w.origin, p.cmd, list(coalesce(scaled_rank, 0) ORDER BY place) AS ranks
FROM neighbour_weights w
JOIN (SELECT DISTINCT end_yr, cmd FROM latest) p USING (end_yr)
LEFT JOIN latest ON latest.origin = destination AND latest.cmd = p.cmd
WHERE place <= (SELECT count(DISTINCT origin) FROM latest)
GROUP BY ALL
