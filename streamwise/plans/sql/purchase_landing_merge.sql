-- One row per landed purchase record.
SELECT DISTINCT part, record_offset, customer_id, first_name, last_name, credit_card_number, item_purchased, department,
       employee_id, quantity, price, purchase_date, zip_code, store_id, record_ts, record_key
FROM store_purchases
