SELECT unnest(['night_frauds_pct', 'night_payments_pct', 'small_frauds_pct']) AS metric,
       100 * unnest([avg((hour_key < 6)::INTEGER) FILTER (is_fraud = 1), avg((hour_key < 6)::INTEGER),
                     avg((amount < 10)::INTEGER) FILTER (is_fraud = 1)]) AS value
FROM fact_card_tx
UNION ALL
SELECT unnest(['worst_hour', 'worst_hour_multiple']),
       unnest([first(heure ORDER BY fraudes_pour_10000 DESC, heure),
               max(fraudes / transactions) * sum(transactions) / nullif(sum(fraudes), 0)])
FROM fraud_by_hour
UNION ALL SELECT 'strong_variables', count(*) FROM information_value WHERE force NOT IN ('inutile', 'faible')
UNION ALL
SELECT 'first_call_multiple', sum(taux_conversion_pct) FILTER (pression LIKE '1%')
                              / nullif(sum(taux_conversion_pct) FILTER (pression LIKE '7%'), 0)
FROM contact_pressure
UNION ALL
SELECT 'low_rate_multiple', sum(taux_conversion_pct) FILTER (contexte_taux LIKE '1%')
                            / nullif(sum(taux_conversion_pct) FILTER (contexte_taux LIKE '3%'), 0)
FROM rate_context
