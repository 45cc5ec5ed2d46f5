WITH accounts AS (
    SELECT account_key, count(*) FILTER (min_balance < 0) AS n, min(min_balance) AS lowest
    FROM fact_account_month
    GROUP BY ALL
)
SELECT ['0-jamais à découvert', '1-accidentel (1-2 mois)', '2-récurrent (3-6 mois)', '3-chronique (7 mois ou plus)']
           [1 + (n >= 1)::INTEGER + (n >= 3)::INTEGER + (n >= 7)::INTEGER] AS profil,
       count(*) AS comptes, 100 * comptes / sum(comptes) OVER () AS part_pct, avg(lowest) AS pire_solde_moyen,
       100 * avg(has_loan) AS pct_avec_pret, avg(owner_age) AS age_moyen
FROM accounts JOIN dim_account USING (account_key)
GROUP BY profil
