SELECT disp_id, account_id AS account_key, client_id AS client_key, disp_type AS role FROM silver_disposition
