-- Picks one movement per account and step, moving on to the next day when none is left waiting.
WITH RECURSIVE days AS MATERIALIZED (
    SELECT account_id, tx_date, row_number() OVER (PARTITION BY account_id ORDER BY tx_date) AS day_no,
           list({'id': trans_id, 'amount': round_even(signed_amount * 100, 0)::BIGINT,
                 'balance': round_even(balance_after * 100, 0)::BIGINT}) AS movements
    FROM silver_transaction
    GROUP BY account_id, tx_date
), walk AS (
    SELECT account_id, tx_date, day_no, movements AS waiting, 0::BIGINT AS tx_seq,
           {'size': 0::BIGINT, 'id': 0::BIGINT, 'error': 0::BIGINT, 'balance': 0::BIGINT} AS pick
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT account_id, tx_date, day_no, [m FOR m IN pool IF m.id <> best.id], tx_seq + 1, best
    FROM (
        SELECT *, list_min([{'size': abs(running + m.amount - m.balance), 'id': m.id,
                             'error': running + m.amount - m.balance, 'balance': m.balance} FOR m IN pool]) AS best
        FROM (
            SELECT days.account_id, days.tx_date, days.day_no, tx_seq, pick.balance AS running,
                   if(len(waiting) > 0, waiting, movements) AS pool
            FROM walk
            JOIN days ON days.account_id = walk.account_id AND days.day_no = walk.day_no + (len(waiting) = 0)::BIGINT
        )
    )
)
SELECT pick.id AS trans_id, account_id, tx_date, tx_seq, (pick.size <= 15)::INTEGER AS balance_chain_ok,
       pick.error / 100 AS balance_drift
FROM walk
WHERE tx_seq > 0
