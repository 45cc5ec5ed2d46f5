SELECT tx_id AS transaction_key, COLUMNS('^v\d+$') FROM silver_card_tx
