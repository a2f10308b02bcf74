-- The latest loaded version of every person's registration.
WITH {{registrations}}
SELECT upi_number, year_of_registration, date_of_registration, age, underlying_cause_of_death,
       postcode, council_area, council_area_2019, sex, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY upi_number ORDER BY loaded_at DESC) AS rn FROM registrations)
WHERE rn = 1
