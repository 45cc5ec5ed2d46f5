-- id: Q20
-- domain: banque
-- title: Flux nets par banque
-- question: Which other banks do we gain money from, and lose it to?
-- grain: counterpart bank
SELECT counterpart_bank AS label, count(*) AS n_rows, sum(signed_amount) AS total
FROM fact_transaction
WHERE counterpart_bank IS NOT NULL
GROUP BY counterpart_bank
ORDER BY label
