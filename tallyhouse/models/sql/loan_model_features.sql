WITH inputs AS (
    SELECT loan_key, is_default, amount, duration_months, payment_to_inflow_ratio, pre_avg_balance_6m,
           pre_overdraft_months_6m, unemployment_1996, avg_salary
    FROM fact_loan JOIN silver_account ON account_id = account_key JOIN silver_district USING (district_id)
)
SELECT loan_key, is_default,
       coalesce(COLUMNS(* EXCLUDE (loan_key, is_default))::DOUBLE,
                median(COLUMNS(* EXCLUDE (loan_key, is_default))::DOUBLE) OVER (), 0) AS "\0"
FROM inputs
