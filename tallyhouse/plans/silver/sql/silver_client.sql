WITH padded AS (
    SELECT *, lpad(as_text(birth_number), 6, '0') AS digits, TRY_CAST(digits[3:4] AS INTEGER) AS coded_month
    FROM raw_client SEMI JOIN silver_district USING (district_id)
)
SELECT client_id, district_id,
       TRY_CAST(concat_ws('-', '19' || digits[1:2], coded_month - if(coded_month > 50, 50, 0), digits[5:6]) AS DATE)
           AS birth_date,
       if(coded_month > 50, 'F', 'M') AS gender
FROM padded
WHERE regexp_full_match(digits, '\d{6}') AND birth_date IS NOT NULL
