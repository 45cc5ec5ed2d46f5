SELECT CASE WHEN is_fraud = 1 THEN 'Fraude' ELSE 'Légitime' END AS classe, count(*) AS transactions,
       100 * transactions / sum(transactions) OVER () AS part_transactions_pct, sum(amount) AS montant_total,
       100 * montant_total / nullif(sum(montant_total) OVER (), 0) AS part_montant_pct, avg(amount) AS montant_moyen,
       max(amount) AS montant_max
FROM silver_card_tx
GROUP BY classe
