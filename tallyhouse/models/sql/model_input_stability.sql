WITH payments AS (
    SELECT time_s <= quantile_cont(time_s, 0.75) OVER () AS is_base, amount, COLUMNS('^v\d+$') FROM silver_card_tx
), loans AS (
    SELECT year(granted_on) < 1998 AS is_base, features.* EXCLUDE (loan_key, is_default)
    FROM loan_model_features AS features JOIN silver_loan ON loan_id = loan_key
), inputs AS (
    SELECT 'fraude' AS modele, variable, is_base, round(value, 6) AS value
    FROM (UNPIVOT payments ON COLUMNS(* EXCLUDE (is_base)) INTO NAME variable VALUE value)
    UNION ALL
    SELECT 'loan_default', variable, is_base, round(value, 6)
    FROM (UNPIVOT loans ON COLUMNS(* EXCLUDE (is_base)) INTO NAME variable VALUE value)
), periods AS (
    SELECT modele, variable, n_base, n_recent, [base_values[(k * n_base + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT modele, variable, count(*) FILTER (is_base) AS n_base, count(*) FILTER (NOT is_base) AS n_recent,
               list(value ORDER BY value) FILTER (is_base) AS base_values
        FROM inputs GROUP BY ALL
    )
), shares AS (
    SELECT modele, variable, n_base, n_recent, (count(*) FILTER (is_base) + 0.5) / (n_base + 0.5) AS b,
           (count(*) FILTER (NOT is_base) + 0.5) / (n_recent + 0.5) AS r
    FROM inputs JOIN periods USING (modele, variable)
    GROUP BY modele, variable, n_base, n_recent, len([cut FOR cut IN cuts IF cut < value])
), variables (modele, variable) AS (
    SELECT 'fraude', unnest(list_append(['v' || i FOR i IN range(1, 29)], 'amount'))
    UNION ALL
    SELECT 'loan_default', unnest(['amount', 'duration_months', 'payment_to_inflow_ratio', 'pre_avg_balance_6m',
                                   'pre_overdraft_months_6m', 'unemployment_1996', 'avg_salary'])
)
SELECT modele, variable, coalesce(max(n_base), 0) AS n_base, coalesce(max(n_recent), 0) AS n_recent,
       sum((r - b) * ln(r / b)) FILTER (n_base > 0 AND n_recent > 0) AS psi
FROM variables LEFT JOIN shares USING (modele, variable)
GROUP BY modele, variable
