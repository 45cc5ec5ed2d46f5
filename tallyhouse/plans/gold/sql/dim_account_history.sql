WITH loads AS (
    SELECT account_id, unnest([make_date(y, 12, 31) FOR y IN range(greatest(year(opened_on), 1993), 1999)]) AS loaded_on
    FROM silver_account
), aged AS (
    SELECT account_id, loaded_on, 4 * (loaded_on - birth_date) // 1461 AS age
    FROM loads JOIN dim_account ON account_key = account_id LEFT JOIN dim_client ON client_key = owner_client_key
), states AS (
    SELECT account_id AS account_key, loaded_on,
           CASE WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age >= 65 THEN '65+' END AS owner_age_band,
           EXISTS (FROM silver_loan AS l WHERE l.account_id = aged.account_id AND granted_on <= loaded_on)::INTEGER
               AS has_loan,
           coalesce((SELECT arg_min(card_type, list_position(['gold', 'classic', 'junior'], card_type))
                     FROM dim_card AS c WHERE c.account_key = account_id AND issued_on <= loaded_on), 'none')
               AS best_card_type
    FROM aged
), openings AS (
    SELECT * FROM (SELECT *, concat(owner_age_band, '/', has_loan, '/', best_card_type) AS state FROM states)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_key ORDER BY loaded_on)
)
SELECT account_key, (row_number() OVER versions)::INTEGER AS version, owner_age_band, has_loan, best_card_type,
       loaded_on AS valid_from, lead(loaded_on) OVER versions AS valid_to, (valid_to IS NULL)::INTEGER AS is_current
FROM openings
WINDOW versions AS (PARTITION BY account_key ORDER BY loaded_on)
