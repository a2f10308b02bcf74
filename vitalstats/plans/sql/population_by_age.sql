-- Population per study year, area name and single age, summed over sex; null if any cell is null.
SELECT year, hscp2019name, age,
       CAST(CASE WHEN count(pop) = count(*) THEN sum(pop) END AS BIGINT) AS pop
FROM population_estimates
WHERE year BETWEEN 2014 AND 2023
GROUP BY year, hscp2019name, age
