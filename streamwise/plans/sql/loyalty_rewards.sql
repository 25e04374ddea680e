-- Reward points per purchase with the name key's running total in arrival order.
WITH p AS (SELECT DISTINCT part, record_offset, record_ts, first_name, last_name, price, quantity FROM store_purchases),
k AS (SELECT part, record_offset, record_ts,
             COALESCE(last_name, 'null') || ',' || COALESCE(first_name, 'null') AS customer_key,
             price * quantity AS purchase_total, CAST(trunc(price * quantity) AS BIGINT) AS pts FROM p)
SELECT part, record_offset, customer_key, purchase_total, pts AS current_reward_points,
       CAST(SUM(pts) OVER (PARTITION BY customer_key ORDER BY record_ts, part, record_offset ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total_reward_points,
       0 AS days_from_last_purchase
FROM k
