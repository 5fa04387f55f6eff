WITH repeats AS (SELECT file_name, count(*) AS repeats FROM duplicate_report_rows GROUP BY ALL),
gaps AS (
    SELECT * FROM missing_code_runs
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY run_length DESC, first_code) = 1
)
SELECT file_name, CASE WHEN calls > 0 THEN logged_rows END AS logged_rows, stored_rows, status,
       coalesce(repeats, 0) AS duplicate_rows, first_code AS gap_first, last_code AS gap_last,
       coalesce(run_length, 0) AS gap_length, gap_length > 20 AS gap_warning
FROM stream_manifest_check LEFT JOIN repeats USING (file_name) LEFT JOIN gaps USING (file_name)
