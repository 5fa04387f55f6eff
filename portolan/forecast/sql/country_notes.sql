WITH counts AS (
    SELECT asked AS target_no, ctry_name, count(*) FILTER (target_no = asked) AS forecasts
    FROM (SELECT *, unnest([1, 2]) AS asked FROM published_forecasts)
    WHERE ctry_name IS NOT NULL GROUP BY asked, ctry_name
)
SELECT *,
       if(target_no = 1, 'Products ' || ctry_name || ' may start exporting',
          'Products where ' || ctry_name || ' may develop comparative advantage') AS title,
       CASE WHEN target_no = 2 THEN 'There are ' || forecasts || ' products where ' || ctry_name
                                    || ' may develop comparative advantage.'
            WHEN forecasts >= 20
                THEN 'There are ' || forecasts || ' products ' || ctry_name || ' has not exported.'
            WHEN forecasts >= 2
                THEN 'There are only ' || forecasts || ' products ' || ctry_name
                    || ' has not exported.'
            WHEN forecasts = 1 THEN 'There is only 1 product ' || ctry_name || ' has not exported.'
            ELSE ctry_name || ' already exports all the products in the database.' END
       || if(target_no = 1 AND forecasts < 20, ' Try predicting comparative advantage.', '') AS note
FROM counts
