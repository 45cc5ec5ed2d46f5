-- The CASE values are the published band limits and labels.
SELECT district_id AS district_key, COLUMNS(lambda c: c <> 'district_id' AND c NOT LIKE 'municipalities%'),
       sign(crimes_1996) * ((20000 * abs(crimes_1996)::HUGEINT + inhabitants) // (2 * inhabitants)) / 10
           AS crimes_per_1000_1996,
       CASE WHEN inhabitants < 100000 THEN 'petite (<100k)' WHEN inhabitants < 200000 THEN 'moyenne (100-200k)'
            ELSE 'grande (200k+)' END AS size_class,
       (ntile(4) OVER (ORDER BY coalesce(avg_salary, 0), district_id))::INTEGER AS salary_quartile,
       CASE WHEN unemployment_1996 IS NULL THEN 'inconnu' WHEN unemployment_1996 < 3 THEN 'chômage faible (<3 %)'
            WHEN unemployment_1996 < 5 THEN 'chômage moyen (3-5 %)' ELSE 'chômage élevé (5 %+)' END AS unemployment_band
FROM silver_district
