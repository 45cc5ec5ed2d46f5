SELECT trans_id AS transaction_key, strftime(tx_date, '%Y%m%d')::INTEGER AS date_key, account_id AS account_key,
       tx_type_key, tx_seq, amount, signed_amount, balance_after, counterpart_bank, is_negative_balance,
       balance_chain_ok
FROM silver_transaction NATURAL JOIN ledger_sequence NATURAL JOIN dim_tx_type
