SELECT 'V' || i AS variable, avg(x) FILTER (is_fraud = 0) AS moyenne_legitime,
       avg(x) FILTER (is_fraud = 1) AS moyenne_fraude,
       (moyenne_fraude - moyenne_legitime) / nullif(stddev_pop(x), 0) AS ecart_standardise
FROM range(1, 29) AS components (i)
LEFT JOIN (UNPIVOT (SELECT * FROM silver_card_tx) ON COLUMNS('^v\d+$') INTO NAME component VALUE x)
       ON component = 'v' || i
GROUP BY i
