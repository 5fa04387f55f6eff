WITH files AS (
    SELECT file_name, count(*) AS row_count,
           CASE WHEN regexp_full_match(
               file_name, '(annual|monthly)_(im|ex)ports__?\d{4}_\d{4}_[^_]+_to_[^_]+_\ddg\.tsv'
           ) THEN regexp_split_to_array(file_name, '_+') END AS parts
    FROM trade_reports GROUP BY file_name
)
SELECT file_name, row_count, starts_with(file_name, '.') AS hidden,
       parts[1] AS freq, parts[2] AS side, parts[3]::INT AS first_yr, parts[4]::INT AS last_yr,
       parts[5] AS first_partner, parts[7] AS last_partner, parts[8][1]::INT AS code_level,
       coalesce(freq = 'annual' AND code_level = 6 AND first_yr IN (1996, 2001, 2006, 2011), false)
           AS selected
FROM files
