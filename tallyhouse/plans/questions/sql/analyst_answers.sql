SELECT 'Q19' AS question_id, 'banque' AS domain, 'Activité : jours de semaine' AS title, weekday_name AS label,
       count(*) AS n_rows, sum(amount) AS total
FROM silver_transaction JOIN dim_date ON full_date = tx_date GROUP BY weekday_name
UNION ALL
SELECT 'Q20', 'banque', 'Flux nets par banque', counterpart_bank, count(*), sum(signed_amount)
FROM silver_transaction WHERE counterpart_bank IS NOT NULL GROUP BY counterpart_bank
UNION ALL
SELECT 'M05', 'marketing', 'Souscriptions par formation', education, count(*), sum(subscribed)::DOUBLE
FROM silver_marketing_contact WHERE education IS NOT NULL GROUP BY education
