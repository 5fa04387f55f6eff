WITH profiles AS (
    SELECT CASE id WHEN 'ABW' THEN 'ARB' WHEN 'ROU' THEN 'ROM' WHEN 'TLS' THEN 'TMP' ELSE id END
               AS iso,
           try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon,
           world_region.title AS world_region, income_level.title AS income_level
    FROM country_profiles
    WHERE id IS NOT NULL AND latitude IS DISTINCT FROM ''
    QUALIFY row_number() OVER (PARTITION BY iso ORDER BY entry_no DESC) = 1
)
SELECT code, ctry_name, iso2, iso,
       CASE WHEN isfinite(lat) THEN lat END AS latitude,
       CASE WHEN isfinite(lon) THEN lon END AS longitude,
       world_region, income_level
FROM country_list_clean LEFT JOIN profiles USING (iso)
