SELECT card_id AS card_key, card_type, issued_on, strftime(issued_on, '%Y%m%d')::INTEGER AS issued_date_key,
       account_key, client_key, role AS holder_role
FROM silver_card JOIN bridge_account_client USING (disp_id)
