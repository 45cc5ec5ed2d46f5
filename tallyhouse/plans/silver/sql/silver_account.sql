SELECT account_id, district_id,
       CASE frequency WHEN 'POPLATEK MESICNE' THEN 'monthly' WHEN 'POPLATEK TYDNE' THEN 'weekly'
                      WHEN 'POPLATEK PO OBRATU' THEN 'after_transaction' END AS statement_frequency,
       as_date(open_date) AS opened_on
FROM raw_account SEMI JOIN silver_district USING (district_id)
WHERE statement_frequency IS NOT NULL AND opened_on IS NOT NULL
