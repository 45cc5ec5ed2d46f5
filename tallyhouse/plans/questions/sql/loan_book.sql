SELECT status_code AS statut, any_value(status_label) AS libelle, count(*) AS prets,
       100 * prets / sum(prets) OVER () AS part_prets_pct, sum(amount) / 1e6 AS montant_m,
       100 * montant_m / sum(montant_m) OVER () AS part_montant_pct, avg(amount) AS montant_moyen,
       avg(duration_months) AS duree_moyenne_mois
FROM silver_loan
GROUP BY statut
