SELECT code AS origin, yr, max(obs_value) AS income_per_head
FROM indicator_series JOIN country_list_clean USING (iso)
WHERE series = 'income_per_head' GROUP BY ALL
