-- Purchases handled by employee 000000.
SELECT DISTINCT part, record_offset, purchase_date, employee_id, item_purchased
FROM store_purchases WHERE employee_id IN ('000000')
