-- Persons with two or more registration rows: versions, identical repeats, causes, first and last load.
WITH {{registrations}}
SELECT upi_number, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT loaded_at) AS BIGINT) AS repeats,
       CAST(count(DISTINCT underlying_cause_of_death) AS BIGINT) AS causes,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM registrations GROUP BY upi_number HAVING count(*) >= 2
