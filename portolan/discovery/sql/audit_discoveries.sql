WITH discoveries AS (
    SELECT 1 AS target_no, * FROM new_export_labels JOIN export_presence_panel USING (origin, cmd)
    UNION ALL
    SELECT 2, * FROM new_advantage_labels JOIN advantage_presence_panel USING (origin, cmd)
), earlier_years AS (
    SELECT *, unnest(range(first_yr, yr)) AS earlier_yr FROM discoveries WHERE new_export = 1
), exports AS (
    SELECT origin, cmd, yr FROM trade_flows WHERE trade_value > 0
), quiet_years AS (
    SELECT target_no, origin, cmd, yr, earlier_yr,
        CASE WHEN earlier_yr < start_yr OR earlier_yr > end_yr THEN 0
            WHEN NOT EXISTS (FROM exports e WHERE e.origin = y.origin AND e.yr = earlier_yr) THEN 1
            WHEN NOT EXISTS (FROM exports e WHERE e.cmd = y.cmd AND e.yr = earlier_yr) THEN 2
            ELSE 3 END AS tests_passed
    FROM earlier_years y JOIN country_list_clean ON code = origin
    WHERE flags[earlier_yr - first_yr + 1] = 0
), runs AS (
    SELECT *, if(count(*) OVER three = 3, min(tests_passed) OVER three, 0) AS run_passed
    FROM quiet_years
    WINDOW three AS (PARTITION BY target_no, origin, cmd ORDER BY earlier_yr RANGE 2 PRECEDING)
)
SELECT target_no, origin, cmd, yr, count(*)::INT AS quiet_years,
    count(*) FILTER (tests_passed = 3)::INT AS observed_years,
    ['country_absent', 'country_silent', 'product_silent', 'sound'][max(run_passed) + 1] AS verdict
FROM runs
GROUP BY target_no, origin, cmd, yr
