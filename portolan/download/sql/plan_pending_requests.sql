WITH files AS (
    SELECT DISTINCT unnest([
        'annual_' || kind || '_' || group_label || '_6dg'
        FOR kind IN [
            'imports_1996_2000', 'imports_2001_2005', 'imports_2006_2010', 'imports_2011_2015',
            'exports_1996_2000', 'exports_2001_2005', 'exports_2006_2010', 'exports_2011_2015'
        ]
    ]) AS file_name, 6 AS code_level
    FROM partners_by_period WHERE first_yr = 1996 AND last_yr = 2015
), done AS (
    SELECT file_name, unnest(string_split(regexp_extract(api_string, '[?&]cc=([^&]*)', 1), '%2C'))
               AS id
    FROM api_calls WHERE row_count > 0
), remaining AS (
    SELECT file_name, id, (row_number() OVER (PARTITION BY file_name ORDER BY id) - 1) // 20
               AS request_no
    FROM files JOIN product_codes_by_level USING (code_level) ANTI JOIN done USING (file_name, id)
)
SELECT file_name, request_no, list(id ORDER BY id) AS codes FROM remaining GROUP BY ALL
