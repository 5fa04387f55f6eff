SELECT origin, origin_iso, destination, destination_iso, yr, m.trade_value, cmd
FROM mirror_flows m JOIN screened_reports USING (origin, destination, cmd, yr)
WHERE fault IS NULL AND is_latest AND is_import = (reported_by = 'Import')
  AND printf('%06d', cmd) NOT LIKE '27%'
