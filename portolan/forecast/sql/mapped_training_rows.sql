-- The training rows with their origin's code on the map.
SELECT *, printf('%03d', CASE origin WHEN 842 THEN 840 WHEN 699 THEN 356 WHEN 381 THEN 380
                                     WHEN 251 THEN 250 WHEN 579 THEN 578 WHEN 757 THEN 756
                                     ELSE origin END) AS map_code
FROM training_rows
