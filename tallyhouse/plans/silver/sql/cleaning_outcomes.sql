WITH outcomes (source, tbl, outcome) AS (
    SELECT 'bank', 'district', if(a1 IN (SELECT district_id FROM silver_district), 'accepted', 'D_BAD')
    FROM raw_district
    UNION ALL SELECT 'bank', 'account', if(account_id IN (SELECT account_id FROM silver_account), 'accepted', 'A_BAD')
    FROM raw_account
    UNION ALL SELECT 'bank', 'client', if(client_id IN (SELECT client_id FROM silver_client), 'accepted', 'C_BAD')
    FROM raw_client
    UNION ALL SELECT 'bank', 'disp', if(disp_id IN (SELECT disp_id FROM silver_disposition), 'accepted', 'DP_FK')
    FROM raw_disp
    UNION ALL SELECT 'bank', 'card', if(card_id IN (SELECT card_id FROM silver_card), 'accepted', 'CA_BAD')
    FROM raw_card
    UNION ALL SELECT 'bank', 'loan', if(loan_id IN (SELECT loan_id FROM silver_loan), 'accepted', 'L_BAD')
    FROM raw_loan
    UNION ALL SELECT 'bank', 'order', if(order_id IN (SELECT order_id FROM silver_standing_order), 'accepted', 'O_BAD')
    FROM raw_order
    UNION ALL SELECT 'bank', 'trans', outcome FROM screened_movements
    UNION ALL SELECT 'fraud', 'card_tx', outcome FROM screened_payments
    UNION ALL SELECT 'credit', 'credit',
                     if(row_id IN (SELECT application_id FROM silver_credit_application), 'accepted', 'G_BAD')
    FROM raw_credit
    UNION ALL SELECT 'marketing', 'contact',
                     if(row_id IN (SELECT contact_id FROM silver_marketing_contact), 'accepted', 'M_BAD')
    FROM raw_contact
)
SELECT source, tbl, outcome, count(*) AS n_rows FROM outcomes GROUP BY ALL
