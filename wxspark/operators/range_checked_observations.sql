-- Stored rows failing physical checks, with sorted check names.
SELECT latitude, longitude, dt, v AS violations FROM (
  SELECT latitude, longitude, dt, list_filter([
    CASE WHEN (clouds_all < 0 OR clouds_all > 100) AND NOT isnan(clouds_all) THEN 'clouds_range' END,
    CASE WHEN (humidity < 0 OR humidity > 100) AND NOT isnan(humidity) THEN 'humidity_range' END,
    CASE WHEN (wind_speed < 0 AND NOT isnan(wind_speed)) OR (wind_gust < 0 AND NOT isnan(wind_gust))
           OR (visibility < 0 AND NOT isnan(visibility)) OR (rain_1h < 0 AND NOT isnan(rain_1h)) THEN 'negative' END,
    CASE WHEN (pressure < 870 OR pressure > 1085) AND NOT isnan(pressure) THEN 'pressure_range' END,
    CASE WHEN sunset <= sunrise THEN 'sun_order' END,
    CASE WHEN temp_min > temp_max AND NOT isnan(temp_min) AND NOT isnan(temp_max) THEN 'temp_order' END,
    CASE WHEN ((temp < 173.15 OR temp > 343.15) AND NOT isnan(temp)) OR ((feels_like < 173.15 OR feels_like > 343.15) AND NOT isnan(feels_like))
           OR ((temp_min < 173.15 OR temp_min > 343.15) AND NOT isnan(temp_min)) OR ((temp_max < 173.15 OR temp_max > 343.15) AND NOT isnan(temp_max)) THEN 'temp_range' END,
    CASE WHEN (wind_deg < 0 OR wind_deg > 360) AND NOT isnan(wind_deg) THEN 'wind_deg_range' END
  ], lambda x: x IS NOT NULL) AS v FROM weather_data) WHERE len(v) > 0
