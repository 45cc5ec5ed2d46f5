WITH orphans (target, checked, failed) AS (
    SELECT unnest(['fact_transaction.' || c FOR c IN ['account_key', 'date_key', 'tx_type_key']]), count(*),
           count(*) - unnest([count(opened_on), count(full_date), count(channel)])
    FROM fact_transaction
    LEFT JOIN dim_account USING (account_key) LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_tx_type USING (tx_type_key)
    UNION ALL SELECT 'fact_account_month.account_key', count(*), count(*) - count(opened_on)
    FROM fact_account_month LEFT JOIN dim_account USING (account_key)
    UNION ALL SELECT 'fact_loan.account_key', count(*), count(*) - count(opened_on)
    FROM fact_loan LEFT JOIN dim_account USING (account_key)
    UNION ALL SELECT 'fact_card_tx.hour_key', count(*), count(*) - count(daypart)
    FROM fact_card_tx LEFT JOIN dim_hour USING (hour_key)
    UNION ALL SELECT 'dim_account.district_key', count(*), count(*) - count(region)
    FROM dim_account LEFT JOIN dim_district USING (district_key)
    UNION ALL SELECT 'bridge_account_client.client_key', count(*), count(*) - count(gender)
    FROM bridge_account_client LEFT JOIN dim_client USING (client_key)
    UNION ALL SELECT 'dim_card.account_key', count(*), count(*) - count(opened_on)
    FROM dim_card LEFT JOIN dim_account USING (account_key)
), checks (kind, target, checked, failed) AS (
    SELECT 'key', tbl, n_rows, n_rows - n_keys FROM gold_sizes
    WHERE tbl SIMILAR TO 'dim_(account|client|district|date|card)|fact_(loan|transaction|card_tx|account_month)'
    UNION ALL SELECT 'reference', * FROM orphans
    UNION ALL
    SELECT 'value', unnest(['amount', 'signed_amount', 'balance_chain_ok']), count(*),
           unnest([count(*) FILTER (amount < 0), count(*) FILTER (abs(abs(signed_amount) - amount) > 0.001),
                   count(*) FILTER (balance_chain_ok = 0)])
    FROM fact_transaction
)
SELECT *, (failed <= if(target = 'balance_chain_ok', checked // 1000, 0))::INTEGER AS passed FROM checks
