-- Every report with its flow, its first fault, and whether it is the latest of its side and flow.
WITH oriented AS (
    SELECT *, starts_with(file_name, 'annual_imports_') AS is_import,
           if(is_import, pt_code, rt_code) AS origin,
           if(is_import, rt_code, pt_code) AS destination,
           if(is_import, pt_iso, rt_iso) AS origin_iso,
           if(is_import, rt_iso, pt_iso) AS destination_iso,
           CASE WHEN regexp_full_match(cmd_code, '[0-9]{1,18}') THEN cmd_code::BIGINT END AS cmd,
           CASE WHEN NOT (regexp_matches(file_name, '^annual_(im|ex)ports_')
                          AND ends_with(file_name, '_6dg.tsv')) THEN 'other_file'
                WHEN cmd IS NULL THEN 'bad_product'
                WHEN yr IS NULL OR yr NOT BETWEEN 1996 AND 2015 THEN 'bad_year'
                WHEN rt_code IS NULL OR pt_code IS NULL OR rt_iso IS NULL OR pt_iso IS NULL
                    THEN 'no_country'
                WHEN trade_value IS NULL THEN 'no_value'
                WHEN rt_iso IN (FROM excluded_territories) OR pt_iso IN (FROM excluded_territories)
                    THEN 'territory' END AS fault
    FROM trade_reports
)
SELECT *, report_id = max(report_id) OVER (
    PARTITION BY fault, is_import, origin, destination, cmd, yr
) AS is_latest
FROM oriented
