SELECT origin, destination, cmd, yr, trade_value
FROM mirror_flows ANTI JOIN trade_flows USING (origin, destination, cmd, yr)
WHERE origin IN (SELECT code FROM country_list_clean)
    AND cmd IN (SELECT code FROM product_dimension)
