SELECT target_no, grain, code, yr, count(*) AS candidates, sum(label)::BIGINT AS discoveries,
       avg(label) AS rate
FROM (
    SELECT if(kind = 'exports', 1, 2) AS target_no, yr, label,
           unnest(['origin', 'cmd', 'all']) AS grain, unnest([country, cmd, -1]) AS code
    FROM discovery_labels WHERE kind <> 'imports' AND NOT failed
)
GROUP BY ALL
