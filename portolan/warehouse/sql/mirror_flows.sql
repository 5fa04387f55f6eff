WITH latest AS (SELECT * FROM screened_reports WHERE fault IS NULL AND is_latest)
SELECT origin, destination, cmd, yr,
       i.trade_value AS importer_value, e.trade_value AS exporter_value,
       coalesce(i.trade_value, e.trade_value) AS trade_value,
       if(i.trade_value IS NULL, 'Export', 'Import') AS reported_by
FROM (FROM latest WHERE is_import) i
FULL JOIN (FROM latest WHERE NOT is_import) e USING (origin, destination, cmd, yr)
WHERE coalesce(i.trade_value, e.trade_value) <> 0
