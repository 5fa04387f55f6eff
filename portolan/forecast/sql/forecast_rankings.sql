SELECT target_no, origin, cmd, ctry_name, cmd_name, name_1dg, proba_pred,
       rank() OVER (PARTITION BY target_no, ctry_name ORDER BY proba_pred DESC) AS place_in_country,
       count(*) OVER (PARTITION BY target_no, ctry_name) AS country_rows,
       rank() OVER (PARTITION BY target_no, cmd_name ORDER BY proba_pred DESC) AS place_in_product,
       count(*) OVER (PARTITION BY target_no, cmd_name) AS product_rows
FROM published_forecasts
