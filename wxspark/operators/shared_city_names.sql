-- Names stored for more than one place.
SELECT city_name, count(DISTINCT (latitude, longitude)) AS n_places, count(*) AS n_rows, count(DISTINCT country) AS n_countries
FROM weather_data WHERE city_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT (latitude, longitude)) > 1
