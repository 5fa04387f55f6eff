WITH partners AS (
    SELECT group_label, string_agg(code, '%2C' ORDER BY list_index) AS partners
    FROM partners_by_period WHERE first_yr = 1996 AND last_yr = 2015 GROUP BY ALL
)
SELECT file_name, request_no, codes[1] || ' to ' || codes[-1] AS hs_codes,
       '?type=C&freq=A&px=HS&ps='
       || array_to_string(generate_series(file_name[16:19]::INT, file_name[21:24]::INT), '%2C')
       || '&r=all&p=' || partners || '&rg=' || if(file_name[8:14] = 'imports', '1', '2')
       || '&cc=' || array_to_string(codes, '%2C') || '&fmt=json&max=50000&head=M' AS api_string
FROM plan_pending_requests JOIN partners ON group_label = file_name[26:-5]
