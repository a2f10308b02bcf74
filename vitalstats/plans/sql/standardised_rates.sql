-- Age-standardised rate per listed area and year with limits scaled from those of the death count.
WITH {{annual_groups}}, weights AS (
  SELECT unnest(['0', '1-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59',
                 '60-64', '65-69', '70-74', '75-79', '80-84', '85-89', '90+']) AS age_group,
         unnest([1000, 4000, 5500, 5500, 5500, 6000, 6000, 6500, 7000, 7000, 7000, 7000, 6500, 6000, 5500, 5000, 4000, 2500,
                 1500, 1000]) AS w
), sums AS (
  SELECT council_area, year, CAST(sum(deaths) AS DOUBLE) AS o, sum(w * deaths / nullif(pop, 0)) AS rate,
         sum(w * w * deaths / (CAST(nullif(pop, 0) AS DOUBLE) * pop)) AS v, count(nullif(pop, 0)) = 20 AS whole
  FROM annual JOIN weights USING (age_group) WHERE council_area IN (SELECT council_area FROM council_areas) GROUP BY ALL
)
SELECT council_area, year, CAST(o AS BIGINT) AS deaths, CASE WHEN whole THEN rate END AS std_rate,
       CASE WHEN whole AND o > 0 THEN rate + sqrt(v / o) * (o * (1 - 1 / (9 * o) - 1.96 / (3 * sqrt(o))) ** 3 - o) END AS lowci,
       CASE WHEN whole AND o > 0
            THEN rate + sqrt(v / o) * ((o + 1) * (1 - 1 / (9 * (o + 1)) + 1.96 / (3 * sqrt(o + 1))) ** 3 - o) END AS upci
FROM sums
