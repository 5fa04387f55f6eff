WITH files AS (
    SELECT regexp_extract(api_string, '[?&]rg=([^&]*)', 1) AS rg,
           regexp_extract(api_string, '[?&]ps=([^&]*)', 1) AS ps,
           try_cast(regexp_extract(file_name, '([0-9])dg$', 1) AS INT) AS code_level,
           file_name, min(call_id) AS begun, count(*) AS calls
    FROM api_calls WHERE row_count <> 0 GROUP BY ALL
), downloads AS (
    SELECT rg, ps, code_level, count(*) AS files_seen, list(file_name ORDER BY begun) AS names,
           max_by(calls, begun) AS calls_on_current
    FROM files WHERE rg <> '' AND ps <> '' AND code_level IS NOT NULL GROUP BY ALL
), sizes AS (SELECT code_level, count(*) AS codes FROM product_codes_by_level GROUP BY ALL)
SELECT rg, ps, code_level, files_seen, names[-1] AS current_file, names[-2] AS completed_file,
       CASE WHEN len(string_split(names[-2], '_')) > 2 THEN string_split(names[-2], '_')[-2] END
           AS last_partner,
       calls_on_current,
       files_seen > 1 AND 20 * calls_on_current >= coalesce(codes, 0) AS file_finished,
       if(file_finished OR files_seen = 1, 0, 20 * calls_on_current) AS next_code_index
FROM downloads LEFT JOIN sizes USING (code_level)
