SELECT row_id AS application_id, as_text(checking_balance) AS checking_balance,
       as_whole(months_loan_duration) AS duration_months, as_text(credit_history) AS credit_history,
       as_text(purpose) AS purpose, as_whole(amount) AS amount_dm, as_text(savings_balance) AS savings_balance,
       as_text(employment_length) AS employment_length, as_whole(installment_rate) AS installment_rate,
       as_text(personal_status) AS personal_status, as_text(other_debtors) AS other_debtors,
       as_whole(residence_history) AS residence_years, as_text(property) AS property, as_whole(age) AS age,
       as_text(installment_plan) AS other_installment_plans, as_text(housing) AS housing,
       as_whole(existing_credits) AS existing_credits, as_whole(dependents) AS dependents,
       (as_text(telephone) = 'yes')::INTEGER AS has_telephone,
       (as_text(foreign_worker) = 'yes')::INTEGER AS foreign_worker,
       CASE job WHEN 'mangement self-employed' THEN 'management / self-employed' ELSE as_text(job) END AS job,
       (as_number(default_code) = 2)::INTEGER AS is_default
FROM raw_credit
WHERE duration_months IS NOT NULL AND amount_dm > 0 AND as_whole(age) BETWEEN 18 AND 100
  AND as_number(default_code) IN (1, 2)
