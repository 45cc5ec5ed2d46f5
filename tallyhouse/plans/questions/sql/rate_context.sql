SELECT euribor_band AS contexte_taux, count(*) AS contacts, sum(subscribed)::BIGINT AS souscriptions,
       100 * avg(subscribed) AS taux_conversion_pct, avg(euribor3m) AS euribor_moyen
FROM fact_marketing_contact
GROUP BY ALL
