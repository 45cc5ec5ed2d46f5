WITH traits AS (
    SELECT is_default, checking_balance AS "Compte courant", credit_history AS "Historique de crédit",
           duration_band AS "Durée", amount_band AS "Montant (DM)", savings_balance AS "Épargne", age_band AS "Âge",
           housing AS "Logement"
    FROM fact_credit_application
)
SELECT trait AS variable, modalite, count(*) AS dossiers, sum(is_default)::BIGINT AS defauts,
       100 * avg(is_default) AS taux_defaut_pct
FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE (is_default)) INTO NAME trait VALUE modalite)
GROUP BY ALL
