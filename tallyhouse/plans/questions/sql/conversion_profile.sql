WITH traits AS (
    SELECT subscribed, 'tous contacts' AS "Global", contact_channel AS "Canal", job AS "Métier",
           previous_outcome AS "Campagne précédente", age_band AS "Tranche d'âge"
    FROM fact_marketing_contact
)
SELECT dimension, modalite, count(*) AS contacts, sum(subscribed)::BIGINT AS souscriptions,
       100 * avg(subscribed) AS taux_conversion_pct
FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE (subscribed)) INTO NAME dimension VALUE modalite)
GROUP BY dimension, modalite
HAVING contacts >= if(dimension = 'Métier', 50, 1)
