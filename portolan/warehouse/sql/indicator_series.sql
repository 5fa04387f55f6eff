WITH named AS (
    SELECT DISTINCT id, ctry_name
    FROM country_profiles
    WHERE latitude IS DISTINCT FROM ''
      AND id IN (SELECT iso FROM country_list_clean WHERE start_yr <= 1996 AND end_yr >= 2015)
)
SELECT series, id AS iso, ctry_name, try_cast(obs_date AS INT) AS yr, obs_value
FROM indicator_values JOIN named USING (ctry_name)
WHERE regexp_full_match(obs_date, '[0-9]{4}') AND obs_date BETWEEN '1996' AND '2015'
