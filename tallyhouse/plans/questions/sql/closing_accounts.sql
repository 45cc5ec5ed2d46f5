SELECT * FROM dim_account JOIN fact_account_month USING (account_key) WHERE month_end_date_key = 19981231
