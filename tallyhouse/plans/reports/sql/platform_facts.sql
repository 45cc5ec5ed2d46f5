SELECT unnest(['bronze_rows', 'quarantine']) AS metric,
       unnest([coalesce(sum(n_rows), 0), coalesce(sum(n_rows) FILTER (outcome <> 'accepted'), 0)])::DOUBLE AS value
FROM cleaning_outcomes
UNION ALL SELECT unnest(['dq_pass', 'dq_warn', 'dq_fail']), unnest([n_pass, n_warn, n_fail])
FROM quality_by_dimension WHERE dimension = 'total'
UNION ALL SELECT unnest(['tx', 'chain']), unnest([count(*), 100 * avg(balance_chain_ok)]) FROM fact_transaction
UNION ALL SELECT 'accounts', count(*) FROM dim_account
UNION ALL SELECT unnest(['loans', 'default_cnt', 'default_amt']),
                 unnest([count(*), 100 * avg(is_default), 100 * sum(amount * is_default) / sum(amount)])
FROM fact_loan
UNION ALL SELECT unnest(['card_tx', 'fraud_n', 'fraud_rate']),
                 unnest([count(*), count(*) FILTER (is_fraud = 1), 100 * avg(is_fraud)])
FROM fact_card_tx
