-- Pattern count and amount per zip code and UTC hour of purchase time.
WITH p AS (SELECT DISTINCT part, record_offset, zip_code, purchase_date, price, quantity FROM store_purchases)
SELECT zip_code, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', purchase_date))) AS window_start,
       COUNT(*) AS purchases, SUM(price * quantity) AS amount
FROM p WHERE purchase_date IS NOT NULL GROUP BY ALL
