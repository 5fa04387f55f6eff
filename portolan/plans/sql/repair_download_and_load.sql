-- Recovered reports come after all landed ones, in the order of their answers and places in them.
WITH recovered AS (
    SELECT starts_with(file_name, 'annual_imports_') AS is_import,
           if(is_import, pt_code, rt_code) AS origin, if(is_import, rt_code, pt_code) AS destination,
           try_cast(cmd_code AS BIGINT) AS cmd, yr, trade_value, true AS recovered,
           response_id AS arrival, record_no
    FROM retry_failed_batches JOIN response_records USING (response_id)
    WHERE status = 'appended' AND regexp_matches(file_name, '^annual_(im|ex)ports_.*_6dg$')
        AND regexp_full_match(cmd_code, '[0-9]{1,18}') AND yr BETWEEN 1996 AND 2015
        AND rt_code + pt_code + trade_value IS NOT NULL
        AND rt_iso NOT IN (FROM excluded_territories) AND pt_iso NOT IN (FROM excluded_territories)
), usable AS (
    FROM recovered
    UNION ALL
    SELECT is_import, origin, destination, cmd, yr, trade_value, false, report_id, 0
    FROM screened_reports WHERE fault IS NULL
), settled AS (
    SELECT DISTINCT ON (origin, destination, cmd, yr) *
    FROM usable ORDER BY is_import DESC, recovered DESC, arrival DESC, record_no DESC
)
SELECT origin, destination, cmd, yr, trade_value, recovered
FROM settled ANTI JOIN trade_flows USING (origin, destination, cmd, yr)
WHERE trade_value <> 0 AND origin IN (SELECT code FROM country_list_clean)
    AND cmd IN (SELECT code FROM product_dimension)
