WITH split AS (
    SELECT line_id, file_name, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS cells
    FROM landed_lines
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.0)?')
                 THEN try_cast(replace(cell, '.0', '') AS BIGINT) END FOR cell IN cells] AS longs,
           [try_cast(number AS INT) FOR number IN longs] AS ints,
           [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), nullif(cell, '')) FOR cell IN cells]
               AS texts
    FROM split
), judged AS (
    SELECT *,
           CASE WHEN array_to_string(cells, '') = '' THEN 'blank'
                WHEN cells[1] = 'AltQuantity' THEN 'header'
                WHEN len(cells) <> 35 THEN 'bad_width'
                WHEN list_bool_or([cells[i] <> '' AND longs[i] IS NULL FOR i IN [8, 22, 33]])
                  OR list_bool_or([cells[i] <> '' AND ints[i] IS NULL FOR i IN [9, 17, 35]])
                    THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, file_name, status,
       texts[32] AS rt_iso, longs[33] AS rt_code, texts[34] AS rt_title,
       texts[20] AS pt_iso, longs[22] AS pt_code, texts[24] AS pt_title,
       ints[9] AS aggr_level, texts[10] AS cmd_code, texts[11] AS cmd_desc,
       ints[35] AS yr, ints[17] AS period_code, texts[31] AS rg_desc, longs[8] AS trade_value
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, file_name, status FROM judged WHERE status <> 'ok'
