-- Location checks: bad coordinates, repeated places (smallest site id kept), tidied names.
WITH l AS (SELECT *, (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND abs(lat) <= 90 AND abs(lon) <= 180) AS ok FROM locations),
f AS (SELECT lat, lon, min(site_id) AS first_id FROM l WHERE ok GROUP BY 1, 2)
SELECT l.site_id, trim(regexp_replace(l.city, '\s+', ' ', 'g')) AS city_clean, l.lat, l.lon,
       CASE WHEN NOT l.ok THEN 'bad_coordinates' WHEN f.first_id < l.site_id THEN 'duplicate' ELSE 'ok' END AS status,
       CASE WHEN l.ok AND f.first_id < l.site_id THEN f.first_id END AS duplicate_of
FROM l LEFT JOIN f ON l.ok AND l.lat = f.lat AND l.lon = f.lon
