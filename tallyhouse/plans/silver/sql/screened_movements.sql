WITH typed AS (
    SELECT row_id, trans_id, account_id, trans_type, as_date(trans_date) AS tx_date, as_trimmed(k_symbol) AS symbol,
           CASE operation WHEN 'VYBER KARTOU' THEN 'card_withdrawal' WHEN 'VKLAD' THEN 'cash_deposit'
                          WHEN 'PREVOD Z UCTU' THEN 'incoming_transfer' WHEN 'VYBER' THEN 'cash_withdrawal'
                          WHEN 'PREVOD NA UCET' THEN 'outgoing_transfer'
                          ELSE if(symbol = 'UROK', 'interest_credit', NULL) END AS operation,
           as_number(amount) AS amount, as_number(balance) AS balance_after, bank, account
    FROM raw_trans
), judged AS (
    SELECT *, coalesce(tx_date IS NOT NULL AND balance_after IS NOT NULL AND amount >= 0
                       AND trans_type IN ('PRIJEM', 'VYDAJ', 'VYBER')
                       AND account_id IN (SELECT account_id FROM silver_account), false) AS readable
    FROM typed
)
SELECT *, if(trans_type = 'PRIJEM', amount, 0 - amount) AS signed_amount,
       CASE WHEN NOT readable THEN 'T_BAD'
            WHEN row_id > min(row_id) OVER (PARTITION BY trans_id, readable) THEN 'T_DUP'
            WHEN operation IS NULL THEN 'T_OP' ELSE 'accepted' END AS outcome
FROM judged
