-- The CASE values are the published band limits and labels.
SELECT CASE WHEN payment_to_inflow_ratio < 0.1 THEN '1-effort < 10 %'
            WHEN payment_to_inflow_ratio < 0.2 THEN '2-effort 10-20 %'
            WHEN payment_to_inflow_ratio < 0.35 THEN '3-effort 20-35 %'
            ELSE '4-effort 35 % et plus' END AS taux_effort,
       count(*) AS prets, sum(is_default)::BIGINT AS defauts, 100 * avg(is_default) AS taux_defaut_pct,
       avg(pre_avg_balance_6m) AS solde_moyen_avant, avg(pre_overdraft_months_6m) AS mois_decouvert_avant
FROM fact_loan
WHERE pre_avg_monthly_inflow_6m > 0
GROUP BY ALL
