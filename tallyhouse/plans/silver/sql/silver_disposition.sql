SELECT disp_id, client_id, account_id, lower(disp_type) AS disp_type
FROM raw_disp SEMI JOIN silver_client USING (client_id) SEMI JOIN silver_account USING (account_id)
WHERE lower(disp_type) IN ('owner', 'disponent')
