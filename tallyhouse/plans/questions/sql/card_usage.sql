WITH rates AS (SELECT account_key, sum(COLUMNS('^(n_.*)$')) / count(*) AS "\1" FROM fact_account_month GROUP BY ALL)
SELECT best_card_type AS carte, count(*) AS comptes, 100 * comptes / sum(comptes) OVER () AS part_comptes_pct,
       avg(n_tx) AS tx_par_mois, avg(n_cash_tx) AS passages_guichet_par_mois, avg(n_card_tx) AS retraits_carte_par_mois,
       avg(owner_age) AS age_moyen
FROM rates JOIN dim_account USING (account_key)
GROUP BY carte
