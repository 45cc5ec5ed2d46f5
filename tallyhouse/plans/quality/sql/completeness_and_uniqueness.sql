WITH flows (rule_id, tbl, delivered, kept) AS (
    SELECT 'C01', 'trans', (SELECT count(*) FROM raw_trans), count(*) FROM silver_transaction
    UNION ALL SELECT 'C02', 'account', (SELECT count(*) FROM raw_account), count(*) FROM silver_account
    UNION ALL SELECT 'C03', 'loan', (SELECT count(*) FROM raw_loan), count(*) FROM silver_loan
    UNION ALL SELECT 'C04', 'card_tx', (SELECT count(*) FROM raw_card_tx), count(*) FROM silver_card_tx
), rejected AS (
    SELECT tbl, sum(n_rows)::BIGINT AS n FROM cleaning_outcomes WHERE outcome <> 'accepted' GROUP BY tbl
)
SELECT rule_id, delivered AS checked, abs(delivered - kept - coalesce(n, 0)) AS failed
FROM flows LEFT JOIN rejected USING (tbl)
UNION ALL SELECT 'C05', count(*), count(*) FILTER (account_id NOT IN (SELECT account_id FROM silver_transaction))
FROM silver_account
UNION ALL SELECT 'C06', count(*), count(*) - count(unemployment_1995 + crimes_1995) FROM silver_district
UNION ALL SELECT 'U01', count(*), count(*) - count(DISTINCT trans_id) FROM silver_transaction
UNION ALL SELECT 'U02', count(*), count(*) - count(DISTINCT (account_id, tx_seq)) FROM ledger_sequence
UNION ALL SELECT 'U03', count(*), count(*) - count(DISTINCT account_id) FROM silver_loan
UNION ALL SELECT 'U04', count(*), count(*) FILTER (owners > 1)
FROM (SELECT count(*) FILTER (disp_type = 'owner') AS owners FROM silver_disposition GROUP BY account_id)
UNION ALL SELECT 'U05', coalesce(sum(copies), 0)::BIGINT, count(*) FILTER (copies > 1)
FROM (SELECT * EXCLUDE (tx_id), count(*) AS copies FROM silver_card_tx GROUP BY ALL)
UNION ALL SELECT 'U06', count(*), count(*) - count(owner_client_key) FROM dim_account
