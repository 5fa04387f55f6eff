-- DuckDB has no NFKD; for accented Latin letters, stripping accents gives the same.
SELECT code, ctry_name,
       regexp_replace(strip_accents(ctry_name), '[^\x00-\x7f]', '', 'g') AS ascii_name,
       nullif(iso2, 'NULL') AS iso2, iso,
       CASE WHEN regexp_full_match(start_yr, '[0-9]{1,9}') THEN start_yr::INT END AS start_yr,
       CASE WHEN regexp_full_match(end_yr, '[0-9]{1,9}') THEN end_yr::INT END AS end_yr
FROM country_list
WHERE code <> 0 AND iso <> 'NULL' AND iso NOT IN (SELECT iso FROM excluded_territories)
