-- Rows more than three sample standard deviations from their place's monthly mean.
WITH r AS (SELECT latitude, longitude, dt, temp - 273.15 AS t, date_trunc('month', (DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))) AS m FROM weather_data WHERE NOT (latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR temp IS NULL OR isnan(temp) OR feels_like IS NULL OR isnan(feels_like) OR temp_min IS NULL OR isnan(temp_min) OR temp_max IS NULL OR isnan(temp_max) OR pressure IS NULL OR isnan(pressure) OR humidity IS NULL OR isnan(humidity) OR visibility IS NULL OR isnan(visibility) OR wind_speed IS NULL OR isnan(wind_speed) OR wind_deg IS NULL OR isnan(wind_deg) OR clouds_all IS NULL OR isnan(clouds_all) OR dt IS NULL OR country IS NULL OR sunrise IS NULL OR sunset IS NULL OR timezone IS NULL OR city_name IS NULL)),
s AS (SELECT latitude, longitude, m, avg(t) AS mu, stddev_samp(t) AS sd, count(*) AS n FROM r GROUP BY 1, 2, 3)
SELECT r.latitude, r.longitude, r.dt, r.t AS temp_celsius, s.mu AS month_mean_celsius, (r.t - s.mu) / s.sd AS z_score
FROM r JOIN s USING (latitude, longitude, m) WHERE s.n >= 10 AND s.sd > 0 AND abs((r.t - s.mu) / s.sd) > 3
