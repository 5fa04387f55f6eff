WITH offences (check_name, copies) AS (
    SELECT 'flows_key', count(*) FROM trade_flows
    GROUP BY origin, destination, cmd, yr HAVING count(*) > 1
    UNION ALL SELECT 'training_key', count(*) FROM training_rows
    GROUP BY origin, cmd, yr, target_no HAVING count(*) > 1
    UNION ALL SELECT 'flows_origin', count(*) FROM trade_flows
    ANTI JOIN country_list_clean ON code = origin GROUP BY origin
    UNION ALL SELECT 'flows_destination', count(*) FROM trade_flows
    ANTI JOIN country_list_clean ON code = destination GROUP BY destination
    UNION ALL SELECT 'flows_cmd', count(*) FROM trade_flows
    ANTI JOIN product_dimension ON code = cmd GROUP BY cmd
    UNION ALL SELECT 'training_origin', count(*) FROM training_rows
    ANTI JOIN country_list_clean ON code = origin GROUP BY origin
    UNION ALL SELECT 'training_cmd', count(*) FROM training_rows
    ANTI JOIN product_dimension ON code = cmd GROUP BY cmd
    UNION ALL SELECT 'training_second_target', count(*)
    FROM (FROM training_rows WHERE target_no = 2)
    ANTI JOIN (FROM training_rows WHERE target_no = 1) USING (origin, cmd, yr)
    GROUP BY origin, cmd, yr
), checks AS (
    SELECT unnest(['flows_key', 'training_key', 'flows_origin', 'flows_destination', 'flows_cmd',
                   'training_origin', 'training_cmd', 'training_second_target']) AS check_name
)
SELECT check_name, coalesce(sum(copies), 0)::BIGINT AS bad_rows, count(copies) AS bad_keys,
       count(copies) = 0 AS passed
FROM checks LEFT JOIN offences USING (check_name) GROUP BY check_name
