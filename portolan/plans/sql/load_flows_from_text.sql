WITH winners AS (
    SELECT starts_with(file_name, 'annual_imports_') AS is_import,
           if(is_import, pt_code, rt_code) AS origin,
           if(is_import, rt_code, pt_code) AS destination,
           try_cast(cmd_code AS BIGINT) AS cmd, yr, trade_value
    FROM parse_landed_lines
    WHERE regexp_matches(file_name, '^annual_(im|ex)ports_') AND ends_with(file_name, '_6dg.tsv')
      AND yr BETWEEN 1996 AND 2015 AND regexp_full_match(cmd_code, '[0-9]{1,18}')
      AND rt_code IS NOT NULL AND pt_code IS NOT NULL AND trade_value IS NOT NULL
      AND rt_iso NOT IN (FROM excluded_territories) AND pt_iso NOT IN (FROM excluded_territories)
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination, cmd, yr
        ORDER BY is_import DESC, file_name DESC, line_id DESC
    ) = 1
)
SELECT * EXCLUDE (is_import) FROM winners WHERE trade_value <> 0
