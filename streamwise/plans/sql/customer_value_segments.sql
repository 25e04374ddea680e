-- Recency, frequency and spend of every customer with grades by the share of smaller values.
WITH p AS (SELECT DISTINCT part, record_offset, customer_id, purchase_date, price, quantity FROM store_purchases),
c AS (SELECT customer_id, MAX(purchase_date) AS last_purchase, COUNT(*) AS purchases, ROUND(SUM(price * quantity), 2) AS spend
      FROM p GROUP BY customer_id)
SELECT customer_id, last_purchase, purchases, spend,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_grade,
       CAST(1 + 5 * (RANK() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_grade,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_grade
FROM c
