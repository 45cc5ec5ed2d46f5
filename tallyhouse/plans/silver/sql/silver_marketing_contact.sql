WITH typed AS (
    SELECT row_id AS contact_id, as_whole(age) AS age, nullif(as_text(job), 'unknown') AS job,
           nullif(as_text(marital), 'unknown') AS marital_status, nullif(as_text(education), 'unknown') AS education,
           list_position(['no', 'yes'], in_default) - 1 AS has_credit_default,
           list_position(['no', 'yes'], housing) - 1 AS has_housing_loan,
           list_position(['no', 'yes'], loan) - 1 AS has_personal_loan, as_text(contact) AS contact_channel,
           list_position(string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '), month_name)
               AS contact_month,
           as_text(day_of_week) AS contact_weekday, as_whole(duration) AS call_duration_s,
           as_whole(campaign) AS campaign_contacts, as_whole(pdays) AS days_since_prev_campaign,
           as_whole(previous) AS previous_contacts, as_text(poutcome) AS previous_outcome,
           as_number(emp_var_rate) AS emp_var_rate, as_number(cons_price_idx) AS cons_price_idx,
           as_number(cons_conf_idx) AS cons_conf_idx, as_number(euribor3m) AS euribor3m,
           as_number(nr_employed) AS nr_employed, list_position(['no', 'yes'], y) - 1 AS subscribed
    FROM raw_contact
)
SELECT * REPLACE (nullif(days_since_prev_campaign, 999) AS days_since_prev_campaign)
FROM typed
WHERE age + call_duration_s + campaign_contacts + days_since_prev_campaign + previous_contacts + emp_var_rate
      + cons_price_idx + cons_conf_idx + euribor3m + nr_employed + contact_month + subscribed IS NOT NULL
