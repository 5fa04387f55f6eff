SELECT target_no, map_code AS origin, cmd, cmd_average AS proba_pred,
       ctry_name, cmd_name, name_2dg, name_1dg
FROM mapped_training_rows t
JOIN training_year_range USING (target_no)
LEFT JOIN country_dimension c ON c.code = t.origin
LEFT JOIN product_dimension p ON p.code = cmd
WHERE target_no = 2 AND new_export IS NULL AND yr = predict_yr AND cmd_average > 0.005
UNION ALL BY NAME
FROM published_forecasts WHERE target_no <> 2
