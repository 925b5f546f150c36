-- Stored rows, complete rows, covered UTC hours and places per city and UTC day.
SELECT city_name, (DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR temp IS NULL OR isnan(temp) OR feels_like IS NULL OR isnan(feels_like) OR temp_min IS NULL OR isnan(temp_min) OR temp_max IS NULL OR isnan(temp_max) OR pressure IS NULL OR isnan(pressure) OR humidity IS NULL OR isnan(humidity) OR visibility IS NULL OR isnan(visibility) OR wind_speed IS NULL OR isnan(wind_speed) OR wind_deg IS NULL OR isnan(wind_deg) OR clouds_all IS NULL OR isnan(clouds_all) OR dt IS NULL OR country IS NULL OR sunrise IS NULL OR sunset IS NULL OR timezone IS NULL OR city_name IS NULL)) AS n_complete,
       count(DISTINCT CASE WHEN NOT (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR temp IS NULL OR isnan(temp) OR feels_like IS NULL OR isnan(feels_like) OR temp_min IS NULL OR isnan(temp_min) OR temp_max IS NULL OR isnan(temp_max) OR pressure IS NULL OR isnan(pressure) OR humidity IS NULL OR isnan(humidity) OR visibility IS NULL OR isnan(visibility) OR wind_speed IS NULL OR isnan(wind_speed) OR wind_deg IS NULL OR isnan(wind_deg) OR clouds_all IS NULL OR isnan(clouds_all) OR dt IS NULL OR country IS NULL OR sunrise IS NULL OR sunset IS NULL OR timezone IS NULL OR city_name IS NULL) THEN floor((dt % 86400) / 3600) END) AS n_hours,
       count(DISTINCT (latitude, longitude)) AS n_places
FROM weather_data GROUP BY 1, 2
