-- Published counts of listed areas, one row per area, year and age group (all_ages and 20 groups).
WITH kept AS (
  SELECT * FROM published_death_counts WHERE area IN (SELECT hscp2019name FROM council_areas)
)
SELECT area, year, age_group, CAST(deaths AS BIGINT) AS deaths FROM kept UNPIVOT INCLUDE NULLS (deaths FOR col IN (
  all_ages, age_0, age_1_4, age_5_9, age_10_14, age_15_19, age_20_24, age_25_29,
                 age_30_34, age_35_39, age_40_44, age_45_49, age_50_54, age_55_59, age_60_64,
                 age_65_69, age_70_74, age_75_79, age_80_84, age_85_89, age_90_plus))
AS u
JOIN (VALUES ('all_ages', 'all_ages'), ('age_0', '0'), ('age_1_4', '1-4'), ('age_5_9', '5-9'),
             ('age_10_14', '10-14'), ('age_15_19', '15-19'), ('age_20_24', '20-24'),
             ('age_25_29', '25-29'), ('age_30_34', '30-34'), ('age_35_39', '35-39'),
             ('age_40_44', '40-44'), ('age_45_49', '45-49'), ('age_50_54', '50-54'),
             ('age_55_59', '55-59'), ('age_60_64', '60-64'), ('age_65_69', '65-69'),
             ('age_70_74', '70-74'), ('age_75_79', '75-79'), ('age_80_84', '80-84'),
             ('age_85_89', '85-89'), ('age_90_plus', '90+')) AS labels(col, age_group)
  USING (col)
