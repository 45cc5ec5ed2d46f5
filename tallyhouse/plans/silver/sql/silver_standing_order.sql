SELECT order_id, account_id, as_text(bank_to) AS bank_to, as_text(account_to) AS account_to,
       as_number(amount) AS amount, coalesce(meaning, 'unspecified') AS purpose
FROM raw_order SEMI JOIN silver_account USING (account_id) LEFT JOIN purpose_codes ON code = as_trimmed(k_symbol)
WHERE as_number(amount) > 0
