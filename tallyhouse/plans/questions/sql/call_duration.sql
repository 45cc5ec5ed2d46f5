SELECT duration_band AS duree_appel, count(*) AS contacts, sum(subscribed)::BIGINT AS souscriptions,
       100 * avg(subscribed) AS taux_conversion_pct
FROM fact_marketing_contact
GROUP BY ALL
