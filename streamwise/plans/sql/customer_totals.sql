-- Per customer: total shares, total money, volume-weighted average price.
WITH t AS (SELECT DISTINCT part, record_offset, customer_id, shares, share_price FROM stock_trades)
SELECT customer_id, CAST(SUM(shares) AS BIGINT) AS total_shares, SUM(share_price * shares) AS total_price,
       SUM(share_price * shares) / NULLIF(SUM(shares), 0) AS average_price
FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
