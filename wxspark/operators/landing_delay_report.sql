-- Per poll run over distinct fetches: late landings, worst delay, landing range.
WITH f AS (SELECT DISTINCT fetch_id, poll_id, requested_at, landed_at FROM raw_responses),
d AS (SELECT *, CAST(floor(epoch_us(landed_at - requested_at) / 1e6) AS BIGINT) AS delay FROM f)
SELECT poll_id, count(*) AS n_fetches, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_seconds,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM d GROUP BY 1
