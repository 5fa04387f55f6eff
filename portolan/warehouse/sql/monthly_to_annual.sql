WITH latest AS (
    SELECT split_part(file_name, '_', 2) AS side,
           if(side = 'imports', pt_code, rt_code) AS origin,
           if(side = 'imports', rt_code, pt_code) AS destination,
           try_cast(cmd_code AS BIGINT) AS cmd, period_code // 100 AS yr, trade_value
    FROM trade_reports
    WHERE regexp_matches(file_name, '^monthly_(im|ex)ports_') AND ends_with(file_name, '_6dg.tsv')
      AND rt_code IS NOT NULL AND pt_code IS NOT NULL AND trade_value IS NOT NULL
      AND regexp_full_match(cmd_code, '[0-9]{1,18}')
      AND regexp_full_match(period_code::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])')
    QUALIFY report_id = max(report_id) OVER (
        PARTITION BY side, origin, destination, cmd, period_code
    )
), yearly AS (
    SELECT side, origin, destination, cmd, yr,
           count(*)::INT AS months, sum(trade_value)::BIGINT AS monthly_total
    FROM latest GROUP BY ALL
)
SELECT yearly.*, trade_value AS stored_value, monthly_total - trade_value AS difference
FROM yearly LEFT JOIN trade_flows USING (origin, destination, cmd, yr)
