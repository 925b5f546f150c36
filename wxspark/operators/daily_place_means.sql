-- The nine daily-summary means per place (coordinates) and UTC day; name of the earliest row.
SELECT latitude, longitude, (DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)) AS day, arg_min_null(city_name, dt) AS city_name, avg(temp - 273.15) AS avg_temp_celsius, avg(feels_like - 273.15) AS avg_feels_like_celsius, avg(temp_min - 273.15) AS avg_temp_min_celsius, avg(temp_max - 273.15) AS avg_temp_max_celsius, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity, avg(wind_speed * 3.6) AS avg_wind_speed_kmph, avg(clouds_all) AS avg_cloud_coverage, avg(visibility) AS avg_visibility, count(*) AS n_obs
FROM weather_data WHERE NOT (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR temp IS NULL OR isnan(temp) OR feels_like IS NULL OR isnan(feels_like) OR temp_min IS NULL OR isnan(temp_min) OR temp_max IS NULL OR isnan(temp_max) OR pressure IS NULL OR isnan(pressure) OR humidity IS NULL OR isnan(humidity) OR visibility IS NULL OR isnan(visibility) OR wind_speed IS NULL OR isnan(wind_speed) OR wind_deg IS NULL OR isnan(wind_deg) OR clouds_all IS NULL OR isnan(clouds_all) OR dt IS NULL OR country IS NULL OR sunrise IS NULL OR sunset IS NULL OR timezone IS NULL OR city_name IS NULL) GROUP BY 1, 2, 3
