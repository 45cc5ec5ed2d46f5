WITH postings AS (
    SELECT year(tx_date)::INTEGER AS annee,
           coalesce(sum(amount) FILTER (category = 'statement_fee'), 0) / 1e3 AS frais_releve_k,
           coalesce(sum(amount) FILTER (category = 'overdraft_interest'), 0) / 1e3 AS interets_penalite_k,
           coalesce(sum(amount) FILTER (category = 'interest_credited'), 0) / 1e3 AS interets_verses_k
    FROM silver_transaction
    GROUP BY ALL
), stocks AS (
    SELECT year_month[:4]::INTEGER AS annee, sum(closing_balance) / count(DISTINCT year_month) / 1e6 AS encours_moyen_m
    FROM fact_account_month
    GROUP BY ALL
)
SELECT *, interets_verses_k / nullif(10 * encours_moyen_m, 0) AS taux_servi_implicite_pct
FROM postings JOIN stocks USING (annee)
