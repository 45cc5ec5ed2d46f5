-- The CASE values are the published band limits and labels.
-- The ratio is rounded in whole numbers, so that an exact half is seen as one.
WITH history AS (
    SELECT loan_id, avg(closing_balance) AS pre_avg_balance_6m, avg(credits) AS pre_avg_monthly_inflow_6m,
           avg(debits) AS pre_avg_monthly_outflow_6m, sum(had_overdraft)::BIGINT AS pre_overdraft_months_6m,
           count(*) AS pre_months_observed, nullif(sum(round(credits * 1e4)::HUGEINT), 0) AS inflow
    FROM silver_loan JOIN fact_account_month ON account_key = account_id
    WHERE date_diff('month', (year_month || '-01')::DATE, granted_on) BETWEEN 1 AND 6
    GROUP BY loan_id
)
SELECT loan_id AS loan_key, account_id AS account_key, strftime(granted_on, '%Y%m%d')::INTEGER AS granted_date_key,
       loan.* EXCLUDE (loan_id, account_id, granted_on),
       if(status_label LIKE 'finished%', 'terminé', 'en cours') AS lifecycle,
       round(monthly_payment * duration_months - amount) AS interest_cost_implied,
       CASE WHEN amount < 50000 THEN '<50k' WHEN amount < 100000 THEN '50-100k'
            WHEN amount < 200000 THEN '100-200k' ELSE '200k+' END AS amount_band,
       history.* EXCLUDE (loan_id, inflow),
       ((2000 * pre_months_observed * round(monthly_payment * 1e4)::HUGEINT + inflow) // (2 * inflow)) / 1000
           AS payment_to_inflow_ratio
FROM silver_loan AS loan LEFT JOIN history USING (loan_id)
