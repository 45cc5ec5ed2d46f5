WITH typed AS (
    SELECT loan_id, account_id, as_date(loan_date) AS granted_on, as_whole(amount) AS amount,
           TRY_CAST(as_whole(duration) AS INTEGER) AS duration_months, as_number(payments) AS monthly_payment,
           status AS status_code,
           CASE status WHEN 'A' THEN 'finished_ok' WHEN 'B' THEN 'finished_not_paid'
                       WHEN 'C' THEN 'running_ok' WHEN 'D' THEN 'running_in_debt' END AS status_label,
           (status IN ('B', 'D'))::INTEGER AS is_default
    FROM raw_loan SEMI JOIN silver_account USING (account_id)
)
SELECT * FROM typed
WHERE granted_on IS NOT NULL AND status_label IS NOT NULL AND amount > 0 AND monthly_payment > 0
  AND duration_months IN (12, 24, 36, 48, 60)
