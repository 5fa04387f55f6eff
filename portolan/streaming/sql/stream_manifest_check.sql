WITH logged AS (
    SELECT file_name || '.tsv' AS file_name, count(*) AS entries,
           sum(coalesce(row_count, 0)) AS promised
    FROM api_calls GROUP BY ALL
), landed AS (
    SELECT file_name, count(*) AS held, max(fetched_at) AS last_fetched_at FROM trade_reports
    GROUP BY ALL
)
SELECT file_name, coalesce(entries, 0) AS calls, coalesce(promised, 0)::BIGINT AS logged_rows,
       coalesce(held, 0) AS stored_rows, last_fetched_at,
       CASE WHEN entries IS NULL THEN 'not_logged' WHEN held IS NULL THEN 'not_found'
            WHEN promised <> held THEN 'mismatch' ELSE 'ok' END AS status
FROM logged FULL JOIN landed USING (file_name)
