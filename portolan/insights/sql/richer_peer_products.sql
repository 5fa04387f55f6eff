WITH incomes AS (FROM country_incomes WHERE yr = 2015 AND income_per_head > 0),
peers AS (
    SELECT a.origin, b.origin AS peer, coalesce(similarity, 0) AS closeness
    FROM incomes a
    JOIN incomes b ON b.income_per_head BETWEEN 1.5 * a.income_per_head AND 2.5 * a.income_per_head
    LEFT JOIN (FROM similarity_rca WHERE end_yr = (SELECT max(yr) FROM trade_flows)) s
        ON s.origin = a.origin AND s.destination = b.origin
)
SELECT own.origin, own.cmd, count(*) AS peers,
       first(peer ORDER BY round(closeness, 9) DESC, peer) AS closest_peer,
       first(closeness ORDER BY round(closeness, 9) DESC, peer) AS similarity
FROM export_presence_panel own
JOIN peers USING (origin)
JOIN export_presence_panel theirs ON theirs.origin = peer AND theirs.cmd = own.cmd
WHERE list_max(own.flags[-3:]) = 0 AND list_min(theirs.flags) = 1
GROUP BY own.origin, own.cmd
