WITH first_copies AS (
    SELECT * FROM screened_movements WHERE outcome IN ('accepted', 'T_OP')
), counts AS (
    SELECT count(*) FILTER (a12 = '?') + count(*) FILTER (a15 = '?') AS D01 FROM raw_district
    UNION ALL BY NAME SELECT count(*) AS A01, count(*) AS A02 FROM silver_account
    UNION ALL BY NAME SELECT count(*) AS C01 FROM silver_client
    UNION ALL BY NAME SELECT count(*) AS CA01 FROM silver_card
    UNION ALL BY NAME SELECT count(*) AS L01 FROM silver_loan
    UNION ALL BY NAME
    SELECT count(*) FILTER (as_trimmed(k_symbol) = '') AS O01, count(*) - count(code) - O01 AS O02
    FROM raw_order LEFT JOIN purpose_codes ON code = as_trimmed(k_symbol)
    UNION ALL BY NAME
    SELECT count(*) FILTER (trans_type = 'VYBER') AS T01, count(*) FILTER (symbol = '') AS T02,
           count(*) FILTER (outcome = 'accepted' AND symbol <> '' AND code IS NULL) AS T10
    FROM first_copies LEFT JOIN purpose_codes ON code = symbol
    UNION ALL BY NAME
    SELECT count(*) FILTER (operation = 'interest_credit') AS T03,
           count(*) - count(counterpart_bank || counterpart_account) AS T04, count(*) FILTER (amount = 0) AS T05,
           count(*) FILTER (balance_after < 0) AS T06, count(*) AS T07, count(*) AS T08
    FROM silver_transaction
    UNION ALL BY NAME SELECT count(*) FILTER (balance_chain_ok = 0) AS T09 FROM ledger_sequence
    UNION ALL BY NAME SELECT count(*) FILTER (outcome = 'F_DUP') AS F01 FROM screened_payments
    UNION ALL BY NAME SELECT count(*) AS F02, count(*) FILTER (amount = 0) AS F03 FROM silver_card_tx
    UNION ALL BY NAME SELECT count(*) FILTER (job = 'mangement self-employed') AS G01 FROM raw_credit
    UNION ALL BY NAME
    SELECT count(*) AS G02, count(*) FILTER (checking_balance = 'unknown') AS G03 FROM silver_credit_application
    UNION ALL BY NAME
    SELECT coalesce(sum(len([c FOR c IN [r.job, marital, r.education, in_default, housing, loan] IF c = 'unknown'])), 0)
               AS M01,
           count(*) - count(days_since_prev_campaign) AS M02, count(*) AS M03, count(*) AS M04
    FROM silver_marketing_contact JOIN raw_contact AS r ON row_id = contact_id
)
SELECT fix_id, n::BIGINT AS rows_affected FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME fix_id VALUE n)
