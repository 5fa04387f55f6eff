WITH long AS (
    FROM (FROM training_rows QUALIFY yr > min(yr) OVER (PARTITION BY target_no))
    UNPIVOT (value FOR feature IN (rca, export_destination, intensity, imports, import_origin,
                                   distance, origin_average, cmd_average))
), moments AS (
    SELECT target_no, feature, avg(value) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM long WHERE new_export IS NOT NULL GROUP BY ALL
), scaled AS (
    SELECT target_no, origin, cmd, yr, new_export, feature, (value - mean) / spread AS z
    FROM long LEFT JOIN moments USING (target_no, feature)
)
FROM scaled
PIVOT (max(z) FOR feature IN ('rca', 'export_destination', 'intensity', 'imports', 'import_origin',
                              'distance', 'origin_average', 'cmd_average'))
