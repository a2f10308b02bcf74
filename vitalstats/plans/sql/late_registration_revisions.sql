-- Per area and registration year: rows loaded before 1 April of the next year, rows loaded later.
WITH {{registrations}}
SELECT council_area, year_of_registration AS year,
       CAST(count(*) FILTER (WHERE loaded_at < make_timestamp(year_of_registration + 1, 4, 1, 0, 0, 0)) AS BIGINT) AS rows_at_close,
       CAST(count(*) FILTER (WHERE loaded_at >= make_timestamp(year_of_registration + 1, 4, 1, 0, 0, 0)) AS BIGINT) AS rows_late,
       CAST(count(*) AS BIGINT) AS rows_total,
       count(*) FILTER (WHERE loaded_at >= make_timestamp(year_of_registration + 1, 4, 1, 0, 0, 0)) / count(*) AS late_share
FROM registrations GROUP BY council_area, year_of_registration
