-- The CASE values are the published band limits and labels.
SELECT tx_id AS transaction_key, time_s, day_index, hour_of_day AS hour_key, amount, is_zero_amount, is_fraud,
       CASE WHEN amount = 0 THEN '0' WHEN amount < 1 THEN '<1' WHEN amount < 10 THEN '1-10'
            WHEN amount < 50 THEN '10-50' WHEN amount < 100 THEN '50-100' WHEN amount < 500 THEN '100-500'
            WHEN amount < 1000 THEN '500-1000' ELSE '1000+' END AS amount_band,
       CASE amount_band WHEN '0' THEN 1 WHEN '<1' THEN 2 WHEN '1-10' THEN 3 WHEN '10-50' THEN 4 WHEN '50-100' THEN 5
            WHEN '100-500' THEN 6 WHEN '500-1000' THEN 7 ELSE 8 END AS amount_band_order
FROM silver_card_tx
