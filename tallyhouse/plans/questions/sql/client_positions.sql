WITH rights AS (SELECT DISTINCT client_key AS holder, role, account_key FROM bridge_account_client)
SELECT client_key, region,
       (SELECT count(*) FROM rights WHERE holder = client_key AND role = 'owner') AS n_owned,
       (SELECT count(*) FROM rights WHERE holder = client_key AND role = 'disponent') AS n_shared,
       (SELECT count(*) FROM dim_card AS card WHERE card.client_key = client.client_key) AS n_cards,
       (SELECT count(*) FROM rights JOIN fact_transaction USING (account_key)
        WHERE holder = client_key AND role = 'owner') AS n_tx,
       (SELECT coalesce(sum(amount), 0)::BIGINT FROM rights JOIN fact_loan USING (account_key)
        WHERE holder = client_key AND role = 'owner') AS amount_lent,
       (SELECT sum(closing_balance) FROM rights JOIN fact_account_month USING (account_key)
        WHERE holder = client_key AND role = 'owner' AND year_month = '1998-12') AS deposits
FROM dim_client AS client JOIN dim_district USING (district_key)
