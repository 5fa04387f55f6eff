WITH expected AS (
    SELECT DISTINCT file_name, id::BIGINT AS code
    FROM (SELECT DISTINCT file_name FROM trade_reports)
    JOIN product_codes_by_level ON right(file_name, 7) = code_level || 'dg.tsv'
    WHERE id <> '77'
), missing AS (
    FROM expected
    EXCEPT SELECT file_name, try_cast(cmd_code AS BIGINT) FROM trade_reports
    WHERE regexp_full_match(cmd_code, '[0-9]{1,18}')
), numbered AS (
    SELECT *, code - row_number() OVER (PARTITION BY file_name ORDER BY code) AS run FROM missing
)
SELECT file_name, min(code) AS first_code, max(code) AS last_code, count(*) AS run_length,
       count(*) > 20 AS too_long
FROM numbered GROUP BY file_name, run
