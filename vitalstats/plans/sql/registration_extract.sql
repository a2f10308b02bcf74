-- Registrations from 2014 on, nine analysis columns under snake_case names.
WITH {{registrations}}
SELECT upi_number, year_of_registration, date_of_registration, age,
       underlying_cause_of_death, postcode, council_area, council_area_2019, sex
FROM registrations
WHERE year_of_registration >= 2014
