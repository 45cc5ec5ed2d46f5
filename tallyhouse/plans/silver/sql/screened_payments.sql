WITH typed AS (
    SELECT row_id, [as_number(field) FOR field IN list_value(*COLUMNS(* EXCLUDE (row_id)))] AS numbers,
           coalesce(list_count(numbers) = 31 AND numbers[30] >= 0 AND numbers[31] IN (0, 1), false) AS readable
    FROM raw_card_tx
)
SELECT row_id, numbers,
       CASE WHEN NOT readable THEN 'F_BAD'
            WHEN row_id > min(row_id) OVER (PARTITION BY [n + 0.0 FOR n IN numbers]) THEN 'F_DUP'
            ELSE 'accepted' END AS outcome
FROM typed
