SELECT (rank() OVER (ORDER BY [operation, category, direction]))::INTEGER AS tx_type_key, *,
       CASE WHEN category = 'statement_fee' OR category LIKE '%interest%' THEN 'Interne (frais & intérêts)'
            WHEN operation LIKE 'cash%' THEN 'Espèces (guichet)'
            WHEN operation LIKE 'card%' THEN 'Carte' ELSE 'Virement' END AS channel,
       CASE category WHEN 'statement_fee' THEN 'Frais & pénalités' WHEN 'overdraft_interest' THEN 'Frais & pénalités'
                     WHEN 'interest_credited' THEN 'Intérêts crédités' WHEN 'pension' THEN 'Pensions'
                     WHEN 'loan_repayment' THEN 'Remboursement de prêt' WHEN 'none' THEN 'Autres opérations'
                     ELSE 'Paiements récurrents' END AS purpose
FROM (SELECT operation, category, direction FROM silver_transaction GROUP BY ALL)
