WITH tiles (target_no, kind, ctry_name, name_1dg, cmd_name, size) AS (
    SELECT target_no, 'country_category', ctry_name, name_1dg, NULL::TEXT, sum(proba_pred)
    FROM published_forecasts GROUP BY ALL
    UNION ALL SELECT target_no, 'country_product', ctry_name, name_1dg, cmd_name, sum(proba_pred)
    FROM published_forecasts GROUP BY ALL
    UNION ALL SELECT target_no, 'product_country', ctry_name, NULL::TEXT, cmd_name, sum(proba_pred)
    FROM published_forecasts GROUP BY ALL
)
SELECT *, size / nullif(sum(size) OVER (
    PARTITION BY target_no, kind, if(kind = 'product_country', cmd_name, ctry_name)
), 0) AS share
FROM tiles
