SELECT coalesce(MAP {'household_payment': 'Loyer, énergie, charges (SIPO)', 'loan_repayment': 'Remboursement de prêt',
                     'insurance': 'Assurance', 'leasing': 'Leasing'}[purpose], 'Non précisé') AS objet,
       count(*) AS ordres, count(DISTINCT account_id) AS comptes,
       100 * comptes / (SELECT count(*) FROM silver_account) AS pct_des_comptes, avg(amount) AS montant_moyen,
       sum(amount) / 1e6 AS total_mensuel_m
FROM silver_standing_order
GROUP BY objet
