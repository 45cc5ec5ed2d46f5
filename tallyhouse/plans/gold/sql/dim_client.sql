-- The CASE values are the published band limits and labels.
SELECT client_id AS client_key, gender, birth_date,
       (4 * (DATE '1998-12-31' - birth_date) // 1461)::INTEGER AS age_at_ref,
       CASE WHEN age_at_ref < 25 THEN '<25' WHEN age_at_ref < 35 THEN '25-34' WHEN age_at_ref < 45 THEN '35-44'
            WHEN age_at_ref < 55 THEN '45-54' WHEN age_at_ref < 65 THEN '55-64' ELSE '65+' END AS age_band,
       district_id AS district_key
FROM silver_client
