SELECT api_string, hs_codes, file_name, count(*) AS attempts,
       min(call_id) AS first_call_id, max(call_id) AS last_call_id
FROM api_calls GROUP BY ALL HAVING sum(coalesce(row_count, 0)) = 0
