SELECT * FROM (
    VALUES ('POJISTNE', 'insurance'), ('SLUZBY', 'statement_fee'), ('UROK', 'interest_credited'),
           ('SANKC. UROK', 'overdraft_interest'), ('SIPO', 'household_payment'), ('DUCHOD', 'pension'),
           ('UVER', 'loan_repayment'), ('LEASING', 'leasing')
) AS codes (code, meaning)
