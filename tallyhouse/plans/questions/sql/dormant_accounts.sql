WITH accounts AS (
    SELECT account_id AS account_key, count(*) AS n, date_diff('month', max(tx_date), DATE '1998-12-01') AS idle_months
    FROM silver_transaction
    GROUP BY account_id
)
SELECT CASE WHEN idle_months < 3 THEN 'Actif (opération depuis oct. 1998)'
            WHEN idle_months < 6 THEN 'Ralenti (dernière opération juil.-sept. 1998)'
            ELSE 'Dormant (aucune opération depuis juil. 1998)' END AS statut,
       count(*) AS comptes, 100 * comptes / sum(comptes) OVER () AS part_pct, avg(n) AS transactions_moyennes,
       100 * avg(has_loan) AS pct_avec_pret, 100 * avg((best_card_type <> 'none')::INTEGER) AS pct_avec_carte
FROM accounts JOIN dim_account USING (account_key)
GROUP BY statut
