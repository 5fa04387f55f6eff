SELECT response_id, record_no,
       record ->> 'rt3ISO' AS rt_iso, try_cast(record ->> 'rtCode' AS BIGINT) AS rt_code,
       record ->> 'rtTitle' AS rt_title,
       record ->> 'pt3ISO' AS pt_iso, try_cast(record ->> 'ptCode' AS BIGINT) AS pt_code,
       record ->> 'ptTitle' AS pt_title,
       try_cast(record ->> 'aggrLevel' AS INT) AS aggr_level,
       record ->> 'cmdCode' AS cmd_code, record ->> 'cmdDescE' AS cmd_desc,
       try_cast(record ->> 'yr' AS INT) AS yr, try_cast(record ->> 'period' AS INT) AS period_code,
       record ->> 'rgDesc' AS rg_desc, try_cast(record ->> 'TradeValue' AS BIGINT) AS trade_value
FROM payload_records
