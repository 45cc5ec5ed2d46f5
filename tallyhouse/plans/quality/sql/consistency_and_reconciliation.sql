WITH totals AS (
    SELECT sum(round_even(100 * signed_amount, 0)::BIGINT) AS moved,
           arg_max(round_even(100 * balance_after, 0)::BIGINT, tx_seq) AS final_balance,
           count(*) FILTER (operation = 'interest_credit') AS postings
    FROM silver_transaction NATURAL JOIN ledger_sequence
    GROUP BY account_id
)
SELECT 'K01' AS rule_id, count(*) AS checked,
       count(*) FILTER (100 * abs(monthly_payment::DECIMAL(28, 8) * duration_months - amount) > amount) AS failed
FROM silver_loan
UNION ALL SELECT 'K02', count(*), count(*) FILTER (tx_date < opened_on)
FROM silver_transaction NATURAL JOIN silver_account
UNION ALL SELECT 'K03', count(*), count(*) FILTER (granted_on < opened_on) FROM silver_loan NATURAL JOIN silver_account
UNION ALL SELECT 'K04', count(*), count(*) FILTER (issued_on < opened_on)
FROM silver_card NATURAL JOIN silver_disposition NATURAL JOIN silver_account
UNION ALL SELECT 'K05', count(*), count(*) FILTER (age < 18 OR duration_months < 1 OR duration_months > 72)
FROM silver_credit_application
UNION ALL SELECT 'K06', count(*), count(*) - count(days_since_prev_campaign)
FROM silver_marketing_contact WHERE previous_contacts > 0
UNION ALL SELECT 'K07', count(*), count(*) FILTER (account_id NOT IN (SELECT account_id FROM silver_loan))
FROM silver_standing_order WHERE purpose = 'loan_repayment'
UNION ALL SELECT 'B01', count(*), count(*) FILTER (abs(balance_drift) > 0.15) FROM ledger_sequence
UNION ALL SELECT 'B02', count(*), count(*) FILTER (abs(moved - final_balance) > 100 + 10 * postings) FROM totals
