SELECT unnest(['default_count_pct', 'default_amount_pct', 'large_to_small', 'mature_default_pct', 'high_to_low_effort',
               'strained_loans_pct', 'strained_defaults_pct']) AS metric,
       unnest([100 * avg(bad), 100 * sum(amount * bad) / sum(amount),
               avg(bad) FILTER (amount >= 200000) / nullif(avg(bad) FILTER (amount < 50000), 0),
               100 * avg(bad) FILTER (granted_date_key BETWEEN 19940101 AND 19971231),
               avg(bad) FILTER (effort >= 0.35) / nullif(avg(bad) FILTER (effort < 0.1), 0),
               100 * avg((effort >= 0.2)::INTEGER), 100 * avg((effort >= 0.2)::INTEGER) FILTER (bad = 1)]) AS value
FROM (SELECT *, is_default AS bad, payment_to_inflow_ratio AS effort FROM fact_loan)
