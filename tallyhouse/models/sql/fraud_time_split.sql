SELECT if(time_s <= cut_time_s, 'train', 'test') AS side, cut_time_s, count(*) AS transactions,
       sum(is_fraud)::BIGINT AS fraudes, sum(amount * is_fraud) AS montant_fraude, min(time_s) AS first_time_s,
       max(time_s) AS last_time_s
FROM (SELECT *, quantile_cont(time_s, 0.75) OVER () AS cut_time_s FROM silver_card_tx)
GROUP BY ALL
