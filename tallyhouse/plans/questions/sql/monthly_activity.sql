SELECT year_month, count(*) AS comptes_ouverts, count(min_balance) AS comptes_actifs, sum(n_tx)::BIGINT AS transactions,
       sum(credits) / 1e6 AS entrees_m, sum(debits) / 1e6 AS sorties_m,
       if(round(entrees_m * 1e8) = round(sorties_m * 1e8), 0, entrees_m - sorties_m) AS flux_net_m,
       sum(closing_balance) / 1e6 AS encours_m
FROM fact_account_month
GROUP BY year_month
