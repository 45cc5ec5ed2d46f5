WITH figures AS (SELECT map(list(indicateur), list(valeur)) AS f FROM key_figures)
SELECT unnest(['loans_to_deposits_pct', 'cards_per_100_accounts']) AS metric,
       unnest([100 * f['Montant total prêté'] / nullif(f['Encours de dépôts au 31/12/1998'], 0),
               100 * f['Cartes émises'] / nullif(f['Comptes ouverts'], 0)]) AS value
FROM figures
UNION ALL
SELECT unnest(['deposit_growth_pct', 'january_net_flow_m', 'other_net_flow_m']),
       unnest([100 * sum(encours_m) FILTER (year_month = '1998-12')
                   / nullif(sum(encours_m) FILTER (year_month = '1997-12'), 0) - 100,
               avg(flux_net_m) FILTER (year_month LIKE '%01'), avg(flux_net_m) FILTER (year_month NOT LIKE '%01')])
FROM monthly_activity WHERE year_month > '1994'
UNION ALL
SELECT unnest(['interest_to_fees', 'penalty_multiple']),
       unnest([max(y.interets_verses_k / nullif(y.frais_releve_k, 0)),
               max(y.interets_penalite_k / if(p.interets_penalite_k < 1, 1, p.interets_penalite_k))])
FROM observable_revenue AS y LEFT JOIN observable_revenue AS p ON p.annee = y.annee - 1 WHERE y.annee = 1998
UNION ALL SELECT 'top_tenth_pct', sum(part_encours_pct) FROM deposit_concentration WHERE segment_riche[1] IN ('a', 'b')
UNION ALL SELECT unnest(['cohort_min_12m', 'cohort_max_12m']), unnest([min(solde_moyen_12m), max(solde_moyen_12m)])
FROM opening_cohorts
UNION ALL SELECT 'january_to_february', sum(operations) FILTER (mois = 1) / sum(operations) FILTER (mois = 2)
FROM seasonality
