-- Stateless reward record of each purchase.
WITH p AS (SELECT DISTINCT part, record_offset, first_name, last_name, price, quantity FROM store_purchases)
SELECT part, record_offset,
       COALESCE(last_name, 'null') || ',' || COALESCE(first_name, 'null') AS customer_key,
       price * quantity AS purchase_total,
       CAST(trunc(price * quantity) AS BIGINT) AS current_reward_points,
       CAST(trunc(price * quantity) AS BIGINT) AS total_reward_points,
       0 AS days_from_last_purchase
FROM p
