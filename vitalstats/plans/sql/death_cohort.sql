-- Registrations of 2014-2023 that carry an area code, year renamed.
WITH {{registrations}}
SELECT upi_number, year_of_registration AS year, date_of_registration, age,
       underlying_cause_of_death, postcode, council_area, council_area_2019, sex
FROM registrations
WHERE year_of_registration BETWEEN 2014 AND 2023 AND council_area IS NOT NULL
