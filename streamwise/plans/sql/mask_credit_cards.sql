-- Each purchase's masked card number.
WITH p AS (SELECT DISTINCT part, record_offset, credit_card_number FROM store_purchases),
s AS (SELECT *, string_split(rtrim(credit_card_number, '-'), '-') AS pieces FROM p)
SELECT part, record_offset,
       CASE WHEN credit_card_number IS NULL THEN NULL
            WHEN len(pieces) >= 4 THEN 'xxxx-xxxx-xxxx-' || pieces[4] ELSE 'xxxx' END AS masked_card
FROM s
