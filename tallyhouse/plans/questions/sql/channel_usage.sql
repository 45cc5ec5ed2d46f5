SELECT channel AS canal, direction AS sens, count(*) AS operations,
       100 * operations / sum(operations) OVER () AS part_operations_pct, sum(amount) / 1e6 AS montant_m,
       100 * montant_m / nullif(sum(montant_m) OVER (), 0) AS part_montant_pct, avg(amount) AS montant_moyen
FROM silver_transaction NATURAL JOIN dim_tx_type
GROUP BY channel, direction
