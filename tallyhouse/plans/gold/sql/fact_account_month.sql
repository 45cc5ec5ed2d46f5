-- Pairs every account month with all of the account's movements up to its end.
WITH pairs AS (
    SELECT a.account_id AS account_key, year_month, date_key, t.*, strftime(tx_date, '%Y-%m') = year_month AS inside
    FROM silver_account AS a
    JOIN dim_date ON is_month_end = 1 AND full_date >= opened_on
    LEFT JOIN (SELECT * FROM silver_transaction NATURAL JOIN ledger_sequence) AS t
           ON t.account_id = a.account_id AND tx_date <= full_date
)
SELECT account_key, year_month, date_key AS month_end_date_key, count(*) FILTER (inside) AS n_tx,
       coalesce(sum(amount) FILTER (inside AND direction = 'credit'), 0) AS credits,
       coalesce(sum(amount) FILTER (inside AND direction = 'debit'), 0) AS debits,
       count(*) FILTER (inside AND operation LIKE 'cash%' AND category NOT IN ('statement_fee', 'overdraft_interest'))
           AS n_cash_tx,
       count(*) FILTER (inside AND operation LIKE 'card%') AS n_card_tx,
       arg_max(balance_after, tx_seq) AS closing_balance, min(balance_after) FILTER (inside) AS min_balance,
       (count(*) FILTER (inside AND balance_after < 0) > 0)::INTEGER AS had_overdraft
FROM pairs
GROUP BY account_key, year_month, date_key
