-- Every stored row with converted units and UTC calendar columns.
SELECT longitude, latitude, temp, feels_like, temp_min, temp_max, pressure, humidity, visibility, wind_speed, wind_deg,
       clouds_all, dt, country, sunrise, sunset, timezone, city_name,
       temp - 273.15 AS temp_celsius, feels_like - 273.15 AS feels_like_celsius, temp_min - 273.15 AS temp_min_celsius,
       temp_max - 273.15 AS temp_max_celsius, wind_speed * 3.6 AS wind_speed_kmph,
       make_timestamp(dt * 1000000) AS timestamp, make_timestamp(sunrise * 1000000) AS sunrise_time,
       make_timestamp(sunset * 1000000) AS sunset_time, (DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)) AS day,
       CAST(hour(make_timestamp(dt * 1000000)) AS INTEGER) AS hour, dayname(make_timestamp(dt * 1000000)) AS day_of_week
FROM weather_data
