WITH judged AS (
    SELECT file_name, trade_value,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN NOT is_latest THEN 'superseded'
                WHEN NOT is_import
                     AND bool_or(is_import) OVER (PARTITION BY fault, origin, destination, cmd, yr)
                    THEN 'mirrored'
                WHEN trade_value = 0 THEN 'zero'
                ELSE 'kept' END AS outcome
    FROM screened_reports
)
SELECT file_name, outcome, count(*) AS reports, coalesce(sum(trade_value), 0)::BIGINT AS total_value
FROM judged GROUP BY ALL
