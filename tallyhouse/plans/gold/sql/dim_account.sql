WITH owners AS (
    SELECT DISTINCT ON (account_key) account_key AS account_id, client_key, gender, age_band, age_at_ref
    FROM bridge_account_client JOIN dim_client USING (client_key)
    WHERE role = 'owner'
    ORDER BY disp_id
)
SELECT account_id AS account_key, district_id AS district_key, statement_frequency, opened_on,
       strftime(opened_on, '%Y%m%d')::INTEGER AS opened_date_key, year(opened_on)::INTEGER AS opening_year,
       (16 * (DATE '1998-12-31' - opened_on) // 487)::INTEGER AS tenure_months_at_ref,
       client_key AS owner_client_key, gender AS owner_gender, age_band AS owner_age_band, age_at_ref AS owner_age,
       (SELECT count(*) FROM bridge_account_client AS b WHERE b.account_key = account_id AND role = 'disponent')
           AS n_disponents,
       (account_id IN (SELECT account_id FROM silver_loan))::INTEGER AS has_loan,
       coalesce((SELECT arg_min(card_type, list_position(['gold', 'classic', 'junior'], card_type))
                 FROM dim_card AS c WHERE c.account_key = account_id), 'none') AS best_card_type
FROM silver_account LEFT JOIN owners USING (account_id)
