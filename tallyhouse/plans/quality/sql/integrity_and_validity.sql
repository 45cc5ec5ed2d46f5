SELECT 'I01' AS rule_id, count(*) AS checked, count(*) - count(opened_on) AS failed
FROM silver_transaction LEFT JOIN silver_account USING (account_id)
UNION ALL SELECT 'I02', count(*), count(*) - count(opened_on)
FROM silver_loan LEFT JOIN silver_account USING (account_id)
UNION ALL SELECT 'I03', count(*), count(*) - count(region)
FROM silver_account LEFT JOIN silver_district USING (district_id)
UNION ALL SELECT 'I04', count(*), count(*) - count(opened_on - birth_date)
FROM silver_disposition LEFT JOIN silver_account USING (account_id) LEFT JOIN silver_client USING (client_id)
UNION ALL SELECT 'I05', count(*), count(*) - count(disp_type)
FROM silver_card LEFT JOIN silver_disposition USING (disp_id)
UNION ALL SELECT 'I06', count(*), count(*) - count(opened_on)
FROM silver_standing_order LEFT JOIN silver_account USING (account_id)
UNION ALL SELECT 'V01', count(*), count(*) FILTER (year(tx_date) NOT BETWEEN 1993 AND 1998) FROM silver_transaction
UNION ALL SELECT 'V02', count(*), count(*) FILTER (DATE '1998-12-31' - birth_date NOT BETWEEN 0 AND 110 * 365.25)
FROM silver_client
UNION ALL SELECT 'V03', count(*), count(*) FILTER (signed_amount * if(direction = 'credit', 1, -1) < 0)
FROM silver_transaction
UNION ALL SELECT 'V04', count(*), count(counterpart_bank) FILTER (operation NOT LIKE '%transfer')
FROM silver_transaction
UNION ALL SELECT 'V05', count(*), count(*) FILTER (amount > 30000) FROM silver_card_tx
UNION ALL SELECT 'V06', count(*), count(*) FILTER (age NOT BETWEEN 18 AND 100) FROM silver_marketing_contact
