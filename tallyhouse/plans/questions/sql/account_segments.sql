-- The CASE values are the published band limits and labels.
WITH last_year AS (
    SELECT account_key, avg(n_tx) AS activity, sum(had_overdraft) AS overdrafts
    FROM fact_account_month
    WHERE year_month LIKE '1998%'
    GROUP BY ALL
)
SELECT CASE WHEN overdrafts >= 3 THEN '5-À surveiller (découvert récurrent)'
            WHEN closing_balance >= 80000 THEN '1-Premium (solde >= 80 k)'
            WHEN owner_age >= 60 THEN '4-Seniors (60 ans et +)'
            WHEN activity >= 8 THEN '2-Actifs (8 opérations/mois et +, top 10 %)'
            ELSE '3-Courants' END AS segment,
       count(*) AS comptes, 100 * comptes / sum(comptes) OVER () AS part_comptes_pct,
       sum((closing_balance + abs(closing_balance)) / 2) / 1e6 AS encours_m, avg(closing_balance) AS solde_moyen,
       avg(activity) AS tx_par_mois, 100 * avg(has_loan) AS pct_avec_pret
FROM closing_accounts JOIN last_year USING (account_key)
GROUP BY segment
