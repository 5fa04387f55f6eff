WITH contents AS (
    SELECT report_id, file_name, json_array(*COLUMNS(* EXCLUDE (report_id, fetched_at))) AS content
    FROM trade_reports
)
SELECT report_id, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY report_id) - 1 AS line_no,
       min(report_id) OVER (PARTITION BY content) AS first_report_id,
       row_number() OVER (PARTITION BY content ORDER BY report_id) AS copy_no
FROM contents QUALIFY copy_no > 1
