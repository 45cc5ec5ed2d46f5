SELECT a1 AS district_id, as_text(a2) AS district_name, lower(as_trimmed(a3)) AS region, as_whole(a4) AS inhabitants,
       as_whole(a5) AS municipalities_lt_500, as_whole(a6) AS municipalities_500_1999,
       as_whole(a7) AS municipalities_2000_9999, as_whole(a8) AS municipalities_gt_10000, as_whole(a9) AS cities,
       as_number(a10) AS urban_ratio, as_whole(a11) AS avg_salary, as_number(a12) AS unemployment_1995,
       as_number(a13) AS unemployment_1996, as_whole(a14) AS entrepreneurs_per_1000, as_whole(a15) AS crimes_1995,
       as_whole(a16) AS crimes_1996
FROM raw_district
WHERE inhabitants > 0 AND coalesce(urban_ratio, 0) BETWEEN 0 AND 100 AND coalesce(avg_salary, 1) > 0
