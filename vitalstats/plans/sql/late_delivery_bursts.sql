-- Late rows of an area, each loaded less than a day after the one before.
WITH {{registrations}}, late AS (
  SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY council_area ORDER BY loaded_at) < INTERVAL 24 HOUR AS joined
  FROM registrations WHERE loaded_at >= date_of_registration + INTERVAL 30 DAY
), numbered AS (
  SELECT *, count(*) FILTER (joined IS NOT TRUE) OVER (PARTITION BY council_area ORDER BY loaded_at) AS burst FROM late
)
SELECT council_area, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(*) AS n_rows,
       min(date_of_registration) AS earliest_date, max(date_of_registration) AS latest_date
FROM numbered GROUP BY council_area, burst
