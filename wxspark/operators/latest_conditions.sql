-- The latest stored row of each place.
SELECT latitude, longitude, arg_max_null(city_name, dt) AS city_name, max(dt) AS dt,
       make_timestamp(max(dt) * 1000000) AS observed_at, arg_max_null(temp, dt) - 273.15 AS temp_celsius,
       arg_max_null(humidity, dt) AS humidity, arg_max_null(wind_speed, dt) * 3.6 AS wind_speed_kmph
FROM weather_data GROUP BY 1, 2
