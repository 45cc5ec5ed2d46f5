-- ROC-AUC by the rank-sum formula; average precision as the mean precision at each fraud.
WITH scores AS (
    UNPIVOT (SELECT is_fraud, amount, COLUMNS('^v\d+$') FROM silver_card_tx)
    ON COLUMNS(* EXCLUDE (is_fraud)) INTO NAME score_name VALUE score
), placed AS (
    SELECT *, rank() OVER down AS first_rank, count(*) OVER down AS selected, sum(is_fraud) OVER down AS caught,
           sum(is_fraud) OVER whole AS p, sum(1 - is_fraud) OVER whole AS n
    FROM scores
    WINDOW whole AS (PARTITION BY score_name), down AS (PARTITION BY score_name ORDER BY score DESC)
), metrics AS (
    SELECT score_name, 1 - (sum(is_fraud * (first_rank + selected) / 2) - p * (p + 1) / 2) / (p * n) AS auc,
           2 * auc - 1 AS gini, avg(caught / selected) FILTER (is_fraud = 1) AS pr_auc,
           max(abs(caught / p - (selected - caught) / n)) AS ks
    FROM placed
    WHERE p > 0 AND n > 0
    GROUP BY score_name, p, n
)
SELECT score_name AS variable, auc, gini, pr_auc, ks
FROM (SELECT if(i = 0, 'amount', 'v' || i) AS score_name FROM range(29) AS positions (i))
LEFT JOIN metrics USING (score_name)
