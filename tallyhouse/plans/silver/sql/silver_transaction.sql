SELECT trans_id, account_id, tx_date, if(trans_type = 'PRIJEM', 'credit', 'debit') AS direction, operation,
       coalesce(meaning, 'none') AS category, amount, signed_amount, balance_after,
       nullif(bank, '') AS counterpart_bank, nullif(account, '') AS counterpart_account,
       (amount = 0)::INTEGER AS is_zero_amount, (balance_after < 0)::INTEGER AS is_negative_balance
FROM screened_movements LEFT JOIN purpose_codes ON code = symbol
WHERE outcome = 'accepted'
