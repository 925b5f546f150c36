-- Pressure change against the same place's latest complete row 3 to 4 hours earlier.
WITH c AS (SELECT latitude, longitude, dt, pressure FROM weather_data WHERE NOT (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR temp IS NULL OR isnan(temp) OR feels_like IS NULL OR isnan(feels_like) OR temp_min IS NULL OR isnan(temp_min) OR temp_max IS NULL OR isnan(temp_max) OR pressure IS NULL OR isnan(pressure) OR humidity IS NULL OR isnan(humidity) OR visibility IS NULL OR isnan(visibility) OR wind_speed IS NULL OR isnan(wind_speed) OR wind_deg IS NULL OR isnan(wind_deg) OR clouds_all IS NULL OR isnan(clouds_all) OR dt IS NULL OR country IS NULL OR sunrise IS NULL OR sunset IS NULL OR timezone IS NULL OR city_name IS NULL)),
j AS (SELECT a.latitude, a.longitude, a.dt, max(b.dt) AS ref_dt FROM c a JOIN c b
        ON a.latitude = b.latitude AND a.longitude = b.longitude AND b.dt BETWEEN a.dt - 14400 AND a.dt - 10800
      GROUP BY 1, 2, 3)
SELECT j.latitude, j.longitude, j.dt, j.ref_dt, a.pressure - b.pressure AS tendency_hpa
FROM j JOIN c a ON a.latitude = j.latitude AND a.longitude = j.longitude AND a.dt = j.dt
       JOIN c b ON b.latitude = j.latitude AND b.longitude = j.longitude AND b.dt = j.ref_dt
