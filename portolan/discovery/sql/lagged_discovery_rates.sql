WITH rates AS (SELECT grain, code, yr + 1 AS next_yr, rate FROM discovery_rates WHERE target_no = 1)
SELECT l.*, coalesce(o.rate, 0) AS origin_average, coalesce(c.rate, 0) AS cmd_average
FROM new_export_labels l
LEFT JOIN rates o ON o.grain = 'origin' AND o.code = origin AND o.next_yr = yr
LEFT JOIN rates c ON c.grain = 'cmd' AND c.code = cmd AND c.next_yr = yr
