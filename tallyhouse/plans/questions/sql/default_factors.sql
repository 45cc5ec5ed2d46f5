WITH factors AS (
    SELECT is_default, amount_band AS "Montant", duration_months || ' mois' AS "Durée", owner_age_band AS "Âge",
           unemployment_band AS "Chômage du district"
    FROM fact_loan JOIN dim_account USING (account_key) JOIN dim_district USING (district_key)
)
SELECT dimension, modalite, count(*) AS prets, sum(is_default)::BIGINT AS defauts,
       100 * avg(is_default) AS taux_defaut_pct
FROM (UNPIVOT factors ON COLUMNS(* EXCLUDE (is_default)) INTO NAME dimension VALUE modalite)
GROUP BY ALL
