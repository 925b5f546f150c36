-- Stored rows of February 2024 (UTC), all columns.
SELECT * FROM weather_data WHERE dt >= 1706745600 AND dt < 1709251200
