SELECT card_id, disp_id, card_type, as_date(issued) AS issued_on
FROM raw_card SEMI JOIN silver_disposition USING (disp_id)
WHERE issued_on IS NOT NULL AND card_type IN ('junior', 'classic', 'gold')
