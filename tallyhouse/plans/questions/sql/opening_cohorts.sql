WITH aged AS (
    SELECT *, date_diff('month', opened_on, (year_month || '-01')::DATE) AS age
    FROM fact_account_month JOIN dim_account USING (account_key)
)
SELECT opening_year AS annee_ouverture, count(DISTINCT account_key) AS comptes,
       avg(closing_balance) FILTER (age = 12) AS solde_moyen_12m,
       avg(closing_balance) FILTER (age = 24) AS solde_moyen_24m,
       avg(n_tx) FILTER (age = 12) AS tx_mois_12m, avg(n_tx) FILTER (age = 24) AS tx_mois_24m
FROM aged
GROUP BY ALL
