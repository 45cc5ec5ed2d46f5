SELECT 'dim_date' AS tbl, count(*) AS n_rows, count(DISTINCT date_key) AS n_keys FROM dim_date
UNION ALL SELECT 'dim_hour', count(*), count(DISTINCT hour_key) FROM dim_hour
UNION ALL SELECT 'dim_district', count(*), count(DISTINCT district_key) FROM dim_district
UNION ALL SELECT 'dim_client', count(*), count(DISTINCT client_key) FROM dim_client
UNION ALL SELECT 'bridge_account_client', count(*), count(DISTINCT disp_id) FROM bridge_account_client
UNION ALL SELECT 'dim_card', count(*), count(DISTINCT card_key) FROM dim_card
UNION ALL SELECT 'dim_account', count(*), count(DISTINCT account_key) FROM dim_account
UNION ALL SELECT 'dim_tx_type', count(*), count(DISTINCT tx_type_key) FROM dim_tx_type
UNION ALL SELECT 'fact_transaction', count(*), count(DISTINCT transaction_key) FROM fact_transaction
UNION ALL SELECT 'fact_account_month', count(*), count(DISTINCT (account_key, year_month)) FROM fact_account_month
UNION ALL SELECT 'fact_loan', count(*), count(DISTINCT loan_key) FROM fact_loan
UNION ALL SELECT 'fact_standing_order', count(*), count(DISTINCT order_key) FROM fact_standing_order
UNION ALL SELECT 'fact_card_tx', count(*), count(DISTINCT transaction_key) FROM fact_card_tx
UNION ALL SELECT 'fact_card_tx_features', count(*), count(DISTINCT transaction_key) FROM fact_card_tx_features
UNION ALL SELECT 'fact_credit_application', count(*), count(DISTINCT application_key) FROM fact_credit_application
UNION ALL SELECT 'fact_marketing_contact', count(*), count(DISTINCT contact_key) FROM fact_marketing_contact
