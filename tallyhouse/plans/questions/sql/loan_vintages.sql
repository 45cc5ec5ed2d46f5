SELECT year(granted_on)::INTEGER AS annee_octroi, count(*) AS prets, sum(is_default)::BIGINT AS defauts,
       100 * avg(is_default) AS taux_defaut_pct,
       100 * avg((status_label LIKE 'running%')::INTEGER) AS pct_encore_en_cours, avg(amount) AS montant_moyen
FROM silver_loan SEMI JOIN dim_date ON full_date = granted_on
GROUP BY ALL
