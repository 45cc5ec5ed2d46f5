WITH ranked AS (
    SELECT closing_balance AS balance, row_number() OVER (ORDER BY balance DESC NULLS LAST) AS r, count(*) OVER () AS n
    FROM closing_accounts
)
SELECT CASE WHEN r <= n // 100 THEN 'a-1 % des comptes' WHEN r <= n // 10 THEN 'b-10 % des comptes'
            ELSE 'c-90 % restants' END AS segment_riche,
       count(*) AS comptes, sum((balance + abs(balance)) / 2) / 1e6 AS encours_m,
       100 * encours_m / nullif(sum(encours_m) OVER (), 0) AS part_encours_pct, avg(balance) AS solde_moyen
FROM ranked
GROUP BY segment_riche
