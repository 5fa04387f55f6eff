WITH states AS (
    SELECT load_no, origin, destination, cmd, yr,
        [old_value, coalesce(old_value, trade_value), trade_value][load_no + 1] AS amount
    FROM upsert_revised_flows, range(3) AS loads(load_no)
), grains AS (
    SELECT *, 'exports_by_product' AS grain, origin AS country, cmd AS item FROM states
    UNION ALL
    SELECT *, 'imports_by_product', destination, cmd FROM states
    UNION ALL
    SELECT *, 'exports_by_partner', origin, destination FROM states
), totals AS (
    SELECT load_no::INT AS load_no, yr, grain, country, item,
        sum(if(amount > 0, amount, 0))::BIGINT AS trade_value,
        count(*) FILTER (amount > 0) AS flows,
        count(*) FILTER (amount > 100) AS large_flows
    FROM grains
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY [trade_value, flows, large_flows] != lag([trade_value, flows, large_flows], 1, [0, 0, 0])
    OVER (PARTITION BY yr, grain, country, item ORDER BY load_no)
