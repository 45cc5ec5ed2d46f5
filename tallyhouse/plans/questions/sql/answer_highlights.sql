WITH listed (finding, label, value, places) AS (
    SELECT 'strong_variable', variable, information_value, 11 FROM information_value WHERE information_value >= 0.1
    UNION ALL SELECT 'top_component', variable, ecart_standardise, 4 FROM separating_components
    UNION ALL SELECT 'top_region', region, comptes, 2 FROM regions
)
SELECT finding, label, (row_number() OVER (PARTITION BY finding ORDER BY round(abs(value), 12) DESC, label))::INTEGER
           AS rang, value
FROM listed WHERE value IS NOT NULL QUALIFY rang <= places
UNION ALL
SELECT 'january_withdrawals', 'part_retraits_pct', 1, max(part_retraits_pct) FROM seasonality WHERE mois = 1
UNION ALL
SELECT 'ordinary_withdrawals', 'part_retraits_pct', 1, avg(part_retraits_pct)
FROM seasonality WHERE mois BETWEEN 2 AND 11
