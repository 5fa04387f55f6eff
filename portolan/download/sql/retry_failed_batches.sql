WITH answers AS (
    SELECT * FROM payload_records
    QUALIFY response_id = min(response_id) OVER (PARTITION BY api_string)
), typed AS (
    SELECT api_string, response_id, json_extract(to_json(json_transform(record, '{
        "AltQuantity": "DOUBLE", "CIFValue": "DOUBLE", "FOBValue": "DOUBLE",
        "GrossWeight": "DOUBLE", "IsLeaf": "INT", "NetWeight": "DOUBLE",
        "TradeQuantity": "DOUBLE", "TradeValue": "BIGINT", "aggrLevel": "INT",
        "cmdCode": "TEXT", "cmdDescE": "TEXT", "cstCode": "TEXT", "cstDesc": "TEXT",
        "estCode": "TEXT", "motCode": "TEXT", "motDesc": "TEXT", "period": "INT",
        "periodDesc": "TEXT", "pfCode": "TEXT", "pt3ISO": "TEXT", "pt3ISO2": "TEXT",
        "ptCode": "BIGINT", "ptCode2": "TEXT", "ptTitle": "TEXT", "ptTitle2": "TEXT",
        "qtAltCode": "TEXT", "qtAltDesc": "TEXT", "qtCode": "TEXT", "qtDesc": "TEXT",
        "rgCode": "INT", "rgDesc": "TEXT", "rt3ISO": "TEXT", "rtCode": "BIGINT",
        "rtTitle": "TEXT", "yr": "INT"
    }')), '$.*') AS fields
    FROM answers
), landed AS (
    SELECT DISTINCT file_name,
           json_extract(json_array(*COLUMNS(* EXCLUDE (report_id, file_name, fetched_at))), '$[*]')
               AS fields
    FROM trade_reports
)
SELECT f.api_string, hs_codes, f.file_name,
       CASE WHEN response_id IS NULL THEN 'no_data'
            WHEN count(landed.file_name) > 0 THEN 'already_present'
            ELSE 'appended' END AS status,
       response_id, if(status = 'appended', count(*), 0) AS rows_added
FROM stream_failed_batches f
LEFT JOIN typed USING (api_string)
LEFT JOIN landed ON landed.file_name = f.file_name || '.tsv' AND landed.fields = typed.fields
GROUP BY f.api_string, hs_codes, f.file_name, response_id
