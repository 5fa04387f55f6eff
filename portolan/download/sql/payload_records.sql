-- Each element, as JSON, of the payloads whose dataset is an array of objects.
WITH datasets AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.dataset[*]') END
               AS records
    FROM api_responses
)
SELECT response_id, api_string, (generate_subscripts(records, 1) - 1)::INT AS record_no,
       unnest(records) AS record
FROM datasets WHERE list_bool_and([json_type(one) = 'OBJECT' FOR one IN records])
