-- Deaths per area and month reported by the end of 2023, times the growth that earlier months saw at later delays.
WITH {{registrations}}, earliest AS (
  SELECT min(loaded_at) AS loaded, arg_min(struct_pack(d := date_of_registration, area := regexp_replace(council_area, '\s', '', 'g'), area_2019 := council_area_2019), loaded_at) AS v
  FROM registrations WHERE loaded_at < DATE '2024-01-01' GROUP BY upi_number
), persons AS (
  SELECT coalesce(a.council_area, b.council_area) AS council_area, date_diff('month', v.d, DATE '2023-12-01') AS age,
         greatest(0, date_diff('month', v.d, CAST(loaded AS DATE))) AS delay
  FROM earliest LEFT JOIN council_areas a ON a.council_area = CASE WHEN regexp_full_match(v.area, '[0-9]') THEN '0' || v.area ELSE v.area END
  LEFT JOIN council_areas b ON b.council_area_2019 = v.area_2019
  WHERE v.d BETWEEN DATE '2014-01-01' AND DATE '2023-12-31' AND coalesce(a.council_area, b.council_area) IS NOT NULL
), growth AS (
  SELECT k, coalesce(count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0), 1) AS g
  FROM range(119) t(k) JOIN persons ON age >= k + 1 GROUP BY k
), reported AS (
  SELECT council_area, age, count(*) AS n FROM persons GROUP BY ALL
)
SELECT a.council_area, CAST(DATE '2023-12-01' - to_months(CAST(m AS INT)) AS DATE) AS month, coalesce(n, 0) AS reported,
       coalesce(n, 0) * coalesce((SELECT product(g) FROM growth WHERE k >= m), 1) AS expected
FROM council_areas a CROSS JOIN range(120) t(m) LEFT JOIN reported r ON r.council_area = a.council_area AND r.age = m
