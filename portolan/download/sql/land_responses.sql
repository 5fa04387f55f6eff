WITH asked AS (
    SELECT *, string_split(nullif(regexp_extract(api_string, '[?&]cc=([^&]*)', 1), ''), '%2C')
               AS codes
    FROM api_responses
), sizes AS (SELECT response_id, count(*) AS records FROM payload_records GROUP BY ALL)
SELECT response_id, file_name, api_string, codes[1] AS first_code, codes[-1] AS last_code,
       fetched_at AS time_stamp, coalesce(records, 0) AS row_count
FROM asked LEFT JOIN sizes USING (response_id)
