WITH spans (first_yr, last_yr) AS (
    VALUES (1996, 2000), (2001, 2005), (2006, 2010), (2011, 2015), (1996, 2015)
), listed AS (
    SELECT *, row_number() OVER (PARTITION BY first_yr, last_yr ORDER BY ascii_name, code) - 1
               AS place
    FROM spans JOIN country_list_clean ON start_yr <= first_yr AND end_yr >= last_yr
)
SELECT first_yr, last_yr, code, place::INT AS list_index, (place // 5)::INT AS group_no,
       min_by(ascii_name, place) OVER five || '_to_' || max_by(ascii_name, place) OVER five
           AS group_label
FROM listed WINDOW five AS (PARTITION BY first_yr, last_yr, place // 5)
