WITH contents AS (SELECT DISTINCT * EXCLUDE (report_id, fetched_at) FROM trade_reports)
SELECT file_name, rt_code, pt_code, cmd_code, period_code, trade_value
FROM (FROM contents EXCEPT FROM contents WHERE COLUMNS(* EXCLUDE (file_name)) IS NULL)
