SELECT owner_age_band AS tranche_age, count(*) AS comptes, 100 * avg((owner_gender = 'F')::INTEGER) AS pct_femmes,
       100 * avg((best_card_type <> 'none')::INTEGER) AS pct_avec_carte, 100 * avg(has_loan) AS pct_avec_pret,
       avg(closing_balance) AS solde_moyen_1998
FROM closing_accounts
WHERE owner_client_key IS NOT NULL
GROUP BY ALL
