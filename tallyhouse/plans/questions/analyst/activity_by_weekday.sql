-- id: Q19
-- domain: banque
-- title: Activité : jours de semaine
-- question: On which days of the week does money move?
-- grain: weekday
SELECT weekday_name AS label, count(*) AS n_rows, sum(amount) AS total
FROM fact_transaction JOIN dim_date USING (date_key)
GROUP BY weekday_name
ORDER BY min(weekday_num)
