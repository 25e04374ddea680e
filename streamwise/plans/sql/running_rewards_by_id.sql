-- Running reward points per customer id in arrival order.
WITH p AS (SELECT DISTINCT part, record_offset, record_ts, customer_id, price, quantity FROM store_purchases),
k AS (SELECT *, CAST(trunc(price * quantity) AS BIGINT) AS points FROM p)
SELECT part, record_offset, customer_id, points,
       CAST(SUM(points) OVER (PARTITION BY customer_id ORDER BY record_ts, part, record_offset ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total_points
FROM k
