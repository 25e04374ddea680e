-- Every purchase with its card masked to the fourth dash-separated group.
WITH p AS (SELECT DISTINCT part, record_offset, customer_id, first_name, last_name, credit_card_number, item_purchased,
                           department, employee_id, quantity, price, purchase_date, zip_code, store_id FROM store_purchases),
s AS (SELECT *, string_split(rtrim(credit_card_number, '-'), '-') AS pieces FROM p)
SELECT part, record_offset, customer_id, first_name, last_name,
       CASE WHEN credit_card_number IS NULL THEN NULL
            WHEN len(pieces) >= 4 THEN 'xxxx-xxxx-xxxx-' || pieces[4] ELSE 'xxxx' END AS credit_card_number,
       item_purchased, department, employee_id, quantity, price, purchase_date, zip_code, store_id
FROM s
