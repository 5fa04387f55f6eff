WITH counts AS (
    SELECT asked AS target_no, cmd_name, count(*) FILTER (target_no = asked) AS forecasts
    FROM (SELECT *, unnest([1, 2]) AS asked FROM published_forecasts)
    WHERE cmd_name IS NOT NULL GROUP BY asked, cmd_name
)
SELECT *,
       if(target_no = 1, 'Countries likely to start exporting ',
          'Countries likely to develop comparative advantage in ') || cmd_name AS title,
       if(target_no = 1,
          if(forecasts = 1, 'Only 1 country has', forecasts || ' countries have')
              || ' not exported ' || cmd_name || '.',
          forecasts || if(forecasts = 1, ' country', ' countries')
              || ' may develop comparative advantage in ' || cmd_name) AS note
FROM counts
