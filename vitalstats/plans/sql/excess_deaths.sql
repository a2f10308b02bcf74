-- Deaths per area and month of 2020-2023 against the mean and the highest of the same month in 2015-2019.
WITH {{registry}}, months AS (
  SELECT a.council_area, CAST(m.month AS DATE) AS month
  FROM council_areas a, generate_series(DATE '2015-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) m(month)
), monthly AS (
  SELECT m.council_area, m.month, count(r.upi_number) AS deaths,
         count(r.upi_number) FILTER (r.underlying_cause_of_death LIKE 'U%') AS covid_deaths
  FROM months m LEFT JOIN registry r
    ON r.council_area = m.council_area AND date_trunc('month', r.date_of_registration) = m.month
  GROUP BY ALL
)
SELECT n.council_area, n.month, n.deaths, avg(b.deaths) AS expected, n.deaths - avg(b.deaths) AS excess,
       (n.deaths - avg(b.deaths)) / nullif(avg(b.deaths), 0) AS excess_share, n.deaths > max(b.deaths) AS above_range, n.covid_deaths
FROM monthly n JOIN monthly b ON b.council_area = n.council_area AND month(b.month) = month(n.month) AND year(b.month) < 2020
WHERE year(n.month) >= 2020
GROUP BY n.council_area, n.month, n.deaths, n.covid_deaths
