-- Wind sector and speed band frequencies per city over complete rows with non-negative speed.
WITH r AS (
  SELECT city_name,
         ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW'][
           CAST(((floor((((wind_deg % 360) + 360) % 360 + 11.25) / 22.5) % 16) + 16) % 16 AS INTEGER) + 1] AS sector,
         CASE WHEN wind_speed < 2 THEN '0-2' WHEN wind_speed < 5 THEN '2-5' WHEN wind_speed < 10 THEN '5-10' ELSE '10+' END AS speed_band
  FROM weather_data WHERE NOT (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR temp IS NULL OR isnan(temp) OR feels_like IS NULL OR isnan(feels_like) OR temp_min IS NULL OR isnan(temp_min) OR temp_max IS NULL OR isnan(temp_max) OR pressure IS NULL OR isnan(pressure) OR humidity IS NULL OR isnan(humidity) OR visibility IS NULL OR isnan(visibility) OR wind_speed IS NULL OR isnan(wind_speed) OR wind_deg IS NULL OR isnan(wind_deg) OR clouds_all IS NULL OR isnan(clouds_all) OR dt IS NULL OR country IS NULL OR sunrise IS NULL OR sunset IS NULL OR timezone IS NULL OR city_name IS NULL) AND wind_speed >= 0)
SELECT city_name, sector, speed_band, count(*) AS n_obs,
       count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share
FROM r GROUP BY 1, 2, 3
