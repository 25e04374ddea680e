-- Zip code, item, date and amount of each purchase.
SELECT DISTINCT part, record_offset, zip_code, item_purchased AS item, purchase_date AS date, price * quantity AS amount
FROM store_purchases
