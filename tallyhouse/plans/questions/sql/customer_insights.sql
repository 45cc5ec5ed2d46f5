SELECT 'women_pct' AS metric, weighted_avg(pct_femmes, comptes) AS value FROM owner_profile
UNION ALL
SELECT unnest(['salary_balance_corr', 'balance_spread_pct', 'salary_spread_pct', 'top_two_regions_pct']),
       unnest([nullif(corr(solde_moyen, salaire_moyen_district), 'NaN'::DOUBLE),
               100 * (max(solde_moyen) / nullif(min(solde_moyen), 0) - 1),
               100 * (max(salaire_moyen_district) / min(salaire_moyen_district) - 1),
               list_sum(max(part_comptes_pct, 2))])
FROM regions
UNION ALL
SELECT unnest(['cash_operations_pct', 'cash_amount_pct']),
       unnest([sum(part_operations_pct * (canal LIKE 'Espèces%')::INTEGER),
               sum(part_montant_pct * (canal LIKE 'Espèces%')::INTEGER)])
FROM channel_usage
UNION ALL SELECT 'inactive_pct', sum(if(statut LIKE 'Actif%', 0, part_pct)) FROM dormant_accounts
UNION ALL SELECT 'with_card_pct', sum(if(carte = 'none', 0, part_comptes_pct)) FROM card_usage
UNION ALL SELECT 'premium_deposits_pct', 100 * sum(if(segment LIKE '1-%', encours_m, 0)) / nullif(sum(encours_m), 0)
FROM account_segments
