SELECT origin, destination, cmd, yr, coalesce(m.trade_value, s.trade_value) AS trade_value,
       s.trade_value AS old_value,
       CASE WHEN s.trade_value IS NULL THEN 'inserted'
            WHEN s.trade_value <> m.trade_value THEN 'updated'
            ELSE 'unchanged' END AS change
FROM trade_flows s FULL JOIN mirror_flows m USING (origin, destination, cmd, yr)
