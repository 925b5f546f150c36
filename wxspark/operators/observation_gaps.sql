-- Consecutive observations of a place more than three hours apart.
SELECT * FROM (
  SELECT latitude, longitude, lag(dt) OVER (PARTITION BY latitude, longitude ORDER BY dt) AS gap_start_dt, dt AS gap_end_dt,
         dt - lag(dt) OVER (PARTITION BY latitude, longitude ORDER BY dt) AS gap_seconds
  FROM weather_data) WHERE gap_seconds > 10800
